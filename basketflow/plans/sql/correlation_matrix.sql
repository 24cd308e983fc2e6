-- Correlations among the forecast features.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), gaps AS (
    SELECT customer_id, order_date,
           CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS gap_days,
           CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS INTEGER) AS gap_no,
           lines, amount
    FROM (SELECT customer_id, order_date, count(*) AS lines, sum(amount) AS amount
          FROM conformed WHERE order_date <= DATE '2025-01-01' GROUP BY 1, 2)
)
, gs AS (
    SELECT customer_id, round_even(avg(gap_days), 0) AS gap_mean, round_even(coalesce(stddev_samp(gap_days), 0), 0) AS gap_sd
    FROM gaps WHERE gap_days IS NOT NULL GROUP BY 1
), rfm AS (
    SELECT customer_id, DATE '2025-01-01' - max(order_date) AS r, count(DISTINCT order_date) AS f, sum(amount) AS m
    FROM conformed WHERE order_date <= DATE '2025-01-01' GROUP BY 1
), j AS (SELECT * FROM rfm JOIN gs USING (customer_id)),
l AS (
    SELECT * FROM j UNPIVOT (va FOR col_a IN (r, f, m, gap_mean, gap_sd))
), pairs AS (
    SELECT a.col_a, b.col_a AS col_b, a.va, b.va AS vb FROM l a JOIN l b USING (customer_id)
)
SELECT col_a, col_b, CASE WHEN var_pop(va) = 0 OR var_pop(vb) = 0 THEN NULL ELSE corr(va, vb) END AS corr
FROM pairs GROUP BY 1, 2
