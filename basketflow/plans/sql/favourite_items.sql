-- Top seven items per customer.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), matrix AS (
    SELECT customer_id, item, sum(quantity) AS quantity FROM conformed WHERE is_main = 1 GROUP BY 1, 2
), favs AS (
    SELECT customer_id, item, quantity,
           row_number() OVER (PARTITION BY customer_id ORDER BY quantity DESC, item) AS rk
    FROM matrix WHERE quantity > 0
)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, item, quantity FROM favs WHERE rk <= 7
