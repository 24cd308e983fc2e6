-- Related products by cosine of buyer sets.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
    SELECT customer_id, product_id FROM conformed GROUP BY 1, 2 HAVING sum(quantity) > 0
), n AS (SELECT product_id, count(*) AS nb FROM buyers GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS shared
    FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
), sc AS (
    SELECT p.*, p.shared / sqrt(na.nb * nr.nb) AS sim
    FROM pairs p JOIN n na ON na.product_id = p.product_id JOIN n nr ON nr.product_id = p.related_id
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_id, sim, shared AS shared_buyers FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sim DESC, related_id) AS rank FROM sc
) WHERE rank <= 25
