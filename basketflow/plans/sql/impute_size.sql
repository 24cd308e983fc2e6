-- Missing sizes filled from the same (item, product_id).
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
, fill AS (SELECT item, product_id, max(size) AS fs FROM conformed WHERE size IS NOT NULL GROUP BY 1, 2)
SELECT c.line_id, c.item, c.product_id,
       CASE WHEN c.size IS NULL AND NOT regexp_matches(c.item, 'Bánh|Muffin|Bagel|Cookie|Xôi|Hạt') THEN f.fs ELSE c.size END AS size,
       CASE WHEN c.size IS NULL AND NOT regexp_matches(c.item, 'Bánh|Muffin|Bagel|Cookie|Xôi|Hạt') AND f.fs IS NOT NULL THEN 1 ELSE 0 END AS imputed
FROM conformed c LEFT JOIN fill f ON f.item = c.item AND f.product_id = c.product_id
