-- Cluster count per cohort.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), baskets AS (
    SELECT c.customer_id, coalesce(m.cohort, 'none') AS cohort, replace(replace(strip_accents(c.item), 'đ', 'd'), 'Đ', 'D') AS item, sum(c.quantity) AS quantity
    FROM conformed c LEFT JOIN members m ON m.member_id = c.customer_id
    WHERE c.is_main = 1 GROUP BY 1, 2, 3
), refunds AS (SELECT customer_id, cohort FROM baskets GROUP BY 1, 2 HAVING bool_and(quantity = 0)), live AS (SELECT * FROM baskets WHERE customer_id NOT IN (SELECT customer_id FROM refunds)),
per AS (
    SELECT cohort, count(DISTINCT customer_id) AS customers, count(DISTINCT item) FILTER (WHERE quantity <> 0) AS products
    FROM live GROUP BY 1
)
SELECT cohort, customers, products,
       CAST(greatest(CASE WHEN customers < 4 * (products // 4) THEN customers // 4 ELSE products // 4 END, 1) AS INTEGER) AS k
FROM per
