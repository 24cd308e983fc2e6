-- Alternating merge of served lists.
WITH rws AS (
    SELECT DISTINCT * FROM served_recs WHERE product_id IS NOT NULL AND list_kind IN ('user_based', 'item_based')
), k AS (SELECT *, rank * 2 + CASE WHEN list_kind = 'user_based' THEN 0 ELSE 1 END AS seq FROM rws),
f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, served_on, product_id ORDER BY seq) AS o FROM k)
    WHERE o = 1
)
SELECT customer_id, served_on, CAST(position AS INTEGER) AS position, product_id, list_kind FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, served_on ORDER BY seq) AS position FROM f
) WHERE position <= 10
