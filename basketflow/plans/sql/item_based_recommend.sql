-- Item-based lists from the partners of each customer's top items.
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
), nb AS (
    SELECT item, neighbour, customer_count, neighbour_qty FROM (
        SELECT item_a AS item, item_b AS neighbour, customer_count, qty_b AS neighbour_qty,
               row_number() OVER (PARTITION BY item_a ORDER BY customer_count DESC, item_b) AS r FROM pairs
    ) WHERE r <= 21
    UNION ALL
    SELECT item, neighbour, customer_count, neighbour_qty FROM (
        SELECT item_b AS item, item_a AS neighbour, customer_count, qty_a AS neighbour_qty,
               row_number() OVER (PARTITION BY item_b ORDER BY customer_count DESC, item_a) AS r FROM pairs
    ) WHERE r <= 21
), seeds AS (
    SELECT customer_id, item, quantity,
           count(*) OVER (PARTITION BY customer_id ORDER BY quantity RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
    FROM favs WHERE rk <= 5
), c AS (
    SELECT s.customer_id, n.neighbour AS item, CAST(sum(s.w) AS DOUBLE) AS score, sum(n.customer_count) AS votes,
           sum(n.neighbour_qty) AS nqty
    FROM seeds s JOIN nb n ON n.item = s.item GROUP BY 1, 2
), shifted AS (SELECT *, score - max(score) OVER (PARTITION BY customer_id) + 5 AS sc FROM c),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sc DESC, votes DESC, nqty / votes DESC, item) AS pos
        FROM shifted
    ) WHERE pos <= 15
), fresh AS (
    SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM matrix m WHERE m.customer_id = f.customer_id AND m.item = f.item)
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, item, sc AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS rank FROM fresh
) WHERE rank <= 10
