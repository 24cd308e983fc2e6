-- Voted similar-quantity item pairs.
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
), shares AS (
    SELECT customer_id, item, quantity, quantity / sum(quantity) OVER (PARTITION BY customer_id) AS share
    FROM matrix WHERE quantity > 0
), big AS (SELECT * FROM shares WHERE share >= 0.2),
cands AS (
    SELECT a.customer_id, a.item AS item_a, b.item AS item_b, a.quantity AS qty_a, b.quantity AS qty_b,
           least(a.quantity, b.quantity) AS low
    FROM big a JOIN big b ON a.customer_id = b.customer_id AND a.item < b.item
    WHERE least(a.quantity, b.quantity) >= 2
      AND abs(a.quantity - b.quantity) / least(a.quantity, b.quantity) <= 0.3
), votes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY low DESC, item_a, item_b) AS rn FROM cands
    ) WHERE rn = 1
), pairs AS (
    SELECT item_a, item_b, sum(qty_a) AS qty_a, sum(qty_b) AS qty_b, count(*) AS customer_count
    FROM votes GROUP BY 1, 2
)
SELECT * FROM pairs
