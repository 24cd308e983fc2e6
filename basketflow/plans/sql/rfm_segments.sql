-- Nearest-rank RFM quintile bands and segment names.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), rfm AS (
    SELECT customer_id, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS r,
           CAST(count(DISTINCT order_date) AS INTEGER) AS f, sum(amount) AS m
    FROM conformed WHERE order_date <= DATE '2025-01-01' GROUP BY customer_id
),
rs AS (SELECT r AS v, row_number() OVER (ORDER BY r) AS pos, count(*) OVER () AS n FROM rfm),
rc AS (SELECT list(v ORDER BY pos) FILTER (WHERE pos IN (greatest(ceil(0.2 * n), 1), greatest(ceil(0.4 * n), 1), greatest(ceil(0.6 * n), 1), greatest(ceil(0.8 * n), 1))) AS cs FROM rs),
fs AS (SELECT f AS v, row_number() OVER (ORDER BY f) AS pos, count(*) OVER () AS n FROM rfm),
fc AS (SELECT list(v ORDER BY pos) FILTER (WHERE pos IN (greatest(ceil(0.2 * n), 1), greatest(ceil(0.4 * n), 1), greatest(ceil(0.6 * n), 1), greatest(ceil(0.8 * n), 1))) AS cs FROM fs),
ms AS (SELECT m AS v, row_number() OVER (ORDER BY m) AS pos, count(*) OVER () AS n FROM rfm),
mc AS (SELECT list(v ORDER BY pos) FILTER (WHERE pos IN (greatest(ceil(0.2 * n), 1), greatest(ceil(0.4 * n), 1), greatest(ceil(0.6 * n), 1), greatest(ceil(0.8 * n), 1))) AS cs FROM ms),
b AS (
    SELECT customer_id, f,
           5 - len(list_filter((SELECT cs FROM rc), lambda x: x < r)) AS r_band,
           1 + len(list_filter((SELECT cs FROM fc), lambda x: x < f)) AS f_band,
           1 + len(list_filter((SELECT cs FROM mc), lambda x: x < m)) AS m_band
    FROM rfm
)
SELECT customer_id, CAST(r_band AS INTEGER) AS r_band, CAST(f_band AS INTEGER) AS f_band, CAST(m_band AS INTEGER) AS m_band,
       CASE WHEN r_band >= 4 AND f_band >= 4 THEN 'champions' WHEN f_band >= 4 THEN 'loyal'
            WHEN r_band >= 4 AND f = 1 THEN 'new' WHEN r_band <= 2 AND f_band >= 3 THEN 'at_risk'
            WHEN r_band = 1 THEN 'lost' ELSE 'other' END AS segment
FROM b
