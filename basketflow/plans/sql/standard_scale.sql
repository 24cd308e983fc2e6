-- Z-scored r, f, m with population deviation.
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
)
, st AS (SELECT avg(r) mr, stddev_pop(r) sr, avg(f) mf, stddev_pop(f) sf, avg(m) mm, stddev_pop(m) sm FROM rfm)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (r - mr) / sr END AS r_z,
       CASE WHEN sf = 0 THEN 0.0 ELSE (f - mf) / sf END AS f_z,
       CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS m_z
FROM rfm, st
