-- Most bought size per customer.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), sizes AS (
    SELECT customer_id, size, quantity FROM (
        SELECT customer_id, size, sum(quantity) AS quantity,
               row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, size) AS rn
        FROM conformed WHERE is_main = 1 AND size IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity) > 0
    ) WHERE rn = 1
)
SELECT * FROM sizes
