-- Every user and item of the purchase lines, once.
SELECT DISTINCT 'user' AS kind, CAST(customer_id AS VARCHAR) AS id FROM order_lines WHERE customer_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'item', CAST(product_id AS VARCHAR) FROM order_lines WHERE product_id IS NOT NULL
