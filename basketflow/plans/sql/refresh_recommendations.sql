-- Latest served lists without new favourites.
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
), rws AS (SELECT DISTINCT * FROM served_recs),
latest AS (
    SELECT r.* FROM rws r
    JOIN (SELECT customer_id, list_kind, max(served_on) AS served_on FROM rws GROUP BY 1, 2) USING (customer_id, list_kind, served_on)
), kept AS (
    SELECT l.* FROM latest l LEFT JOIN products p USING (product_id)
    WHERE NOT EXISTS (SELECT 1 FROM favs f WHERE f.rk <= 7 AND f.customer_id = l.customer_id AND f.item = p.item_name)
)
SELECT customer_id, list_kind, served_on,
       CAST(row_number() OVER (PARTITION BY customer_id, list_kind ORDER BY rank) AS INTEGER) AS rank, product_id
FROM kept
