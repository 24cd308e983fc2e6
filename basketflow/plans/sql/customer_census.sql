-- Customer counts by purchase history.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), valid0 AS (
    SELECT * FROM conformed
    WHERE customer_id NOT IN (SELECT customer_id FROM conformed WHERE category_id IS NULL) AND amount >= 0
), valid AS (SELECT * FROM valid0 WHERE order_date <= DATE '2025-01-01'), daily AS (
    SELECT customer_id, order_date, count(DISTINCT order_id) AS orders FROM valid GROUP BY 1, 2
), per AS (
    SELECT customer_id, max(orders) AS max_daily_orders, count(*) AS purchase_days FROM daily GROUP BY 1
), span AS (SELECT max(order_date) - min(order_date) AS s FROM valid)
SELECT count(*) AS total, count(*) FILTER (WHERE purchase_days = 1) AS one_purchase,
       count(*) FILTER (WHERE purchase_days >= 2) AS repeat,
       count(*) FILTER (WHERE max_daily_orders >= 6 OR purchase_days >= s) AS abnormal
FROM per, span
