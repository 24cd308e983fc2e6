-- Return gap across the split and its class.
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
), sp AS (SELECT max(order_date) - 60 AS s FROM days), per AS (
    SELECT customer_id, max(order_date) FILTER (WHERE order_date <= s) AS last_before,
           min(order_date) FILTER (WHERE order_date > s) AS first_after, count(*) FILTER (WHERE order_date <= s) AS nb,
           any_value(s) AS s
    FROM days, sp GROUP BY 1
)
SELECT customer_id, last_before, first_after, CAST(first_after - last_before AS INTEGER) AS d,
       CAST(s - last_before AS INTEGER) AS r, CAST(least(ceil((first_after - last_before) / 30), 5) AS INTEGER) AS class
FROM per WHERE nb >= 2 AND first_after IS NOT NULL
