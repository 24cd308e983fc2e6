-- Min-max scaled category quantities with absent cells as 0.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
, x AS (
    SELECT customer_id, category_id, sum(quantity) AS x FROM conformed WHERE category_id IS NOT NULL GROUP BY 1, 2
), custs AS (SELECT DISTINCT customer_id FROM x), cats AS (SELECT DISTINCT category_id FROM x),
dense AS (
    SELECT c.customer_id, k.category_id, coalesce(x.x, 0) AS v
    FROM custs c CROSS JOIN cats k LEFT JOIN x ON x.customer_id = c.customer_id AND x.category_id = k.category_id
), st AS (SELECT category_id, min(v) AS lo, max(v) AS hi FROM dense GROUP BY 1)
SELECT x.customer_id, x.category_id, x.x, CASE WHEN hi = lo THEN 0.0 ELSE (x.x - lo) / (hi - lo) END AS scaled
FROM x JOIN st USING (category_id)
