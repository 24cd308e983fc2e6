-- Repeat-model cohort at latest date - 60.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), days AS (
    SELECT customer_id, order_date, sum(amount) AS amount FROM conformed WHERE order_date <= DATE '2025-01-01' GROUP BY 1, 2
), sp AS (SELECT max(order_date) - 60 AS s FROM days)
SELECT customer_id, CAST(count(*) FILTER (WHERE order_date <= s) AS INTEGER) AS days_before,
       CAST(count(*) FILTER (WHERE order_date > s) AS INTEGER) AS days_after,
       CAST(count(*) FILTER (WHERE order_date > s) >= 1 AS INTEGER) AS training
FROM days, sp GROUP BY customer_id HAVING count(*) FILTER (WHERE order_date <= s) >= 2
