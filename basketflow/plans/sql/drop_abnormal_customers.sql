-- Abnormal-customer flags.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), valid AS (
    SELECT * FROM conformed
    WHERE customer_id NOT IN (SELECT customer_id FROM conformed WHERE category_id IS NULL) AND amount >= 0
), daily AS (
    SELECT customer_id, order_date, count(DISTINCT order_id) AS orders FROM valid GROUP BY 1, 2
), per AS (
    SELECT customer_id, CAST(max(orders) AS INTEGER) AS max_daily_orders, CAST(count(*) AS INTEGER) AS purchase_days
    FROM daily GROUP BY 1
), span AS (SELECT max(order_date) - min(order_date) AS s FROM valid),
flags AS (
    SELECT customer_id, max_daily_orders, purchase_days,
           CAST(max_daily_orders >= 6 AS INTEGER) AS busy_day,
           CAST(purchase_days >= floor(s / 1) AS INTEGER) AS every_day
    FROM per, span
)
SELECT *, greatest(busy_day, every_day) AS abnormal FROM flags
