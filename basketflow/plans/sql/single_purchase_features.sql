-- Features of one-purchase-day customers.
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
    SELECT customer_id, max(orders) AS mo, count(*) AS pd FROM daily GROUP BY 1
), span AS (SELECT max(order_date) - min(order_date) AS s FROM valid),
abn AS (SELECT customer_id FROM per, span WHERE mo >= 6 OR pd >= s),
cleaned AS (SELECT * FROM valid WHERE customer_id NOT IN (SELECT customer_id FROM abn)),
b AS (SELECT min(order_date) AS f, max(order_date) AS l FROM cleaned), c2 AS (SELECT * FROM cleaned WHERE order_date <= DATE '2025-01-01'),
one AS (SELECT customer_id, min(order_date) AS d FROM c2 GROUP BY 1 HAVING count(DISTINCT order_date) = 1),
fl AS (
    SELECT * FROM (
        SELECT customer_id, store_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, line_id) AS rn
        FROM c2 WHERE customer_id IN (SELECT customer_id FROM one)
    ) WHERE rn = 1
), m AS (SELECT customer_id, sum(amount) AS m FROM c2 WHERE customer_id IN (SELECT customer_id FROM one) GROUP BY 1)
SELECT customer_id, d AS purchase_date, CAST(DATE '2025-01-01' - d AS INTEGER) AS r, m, store_id, channel
FROM one JOIN fl USING (customer_id) JOIN m USING (customer_id)
