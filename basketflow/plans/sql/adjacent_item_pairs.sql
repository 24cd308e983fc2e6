-- Older adjacent-share pair rule.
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
), ranked AS (
    SELECT customer_id, item, quantity, share,
           row_number() OVER w AS pos, lead(item) OVER w AS nitem, lead(share) OVER w AS nshare,
           lead(quantity) OVER w AS nqty
    FROM shares WINDOW w AS (PARTITION BY customer_id ORDER BY share DESC, item)
), ok AS (
    SELECT * FROM ranked WHERE nshare IS NOT NULL AND nshare >= 0.2 AND (share - nshare) / (nshare + 0.000001) <= 0.3
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS r FROM ok) WHERE r = 1
), p AS (
    SELECT CASE WHEN item > nitem THEN nitem ELSE item END AS item_a,
           CASE WHEN item > nitem THEN item ELSE nitem END AS item_b,
           CASE WHEN item > nitem THEN nqty ELSE quantity END AS qty_a,
           CASE WHEN item > nitem THEN quantity ELSE nqty END AS qty_b
    FROM firsts
)
SELECT item_a, item_b, sum(qty_a) AS qty_a, sum(qty_b) AS qty_b, count(*) AS customer_count FROM p WHERE qty_a >= 2 GROUP BY 1, 2
