-- Active periods per customer and period length (brute force).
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
b AS (SELECT min(order_date) AS f, max(order_date) AS l FROM cleaned), gs AS (SELECT range AS g FROM range(1, (SELECT ((l - f + 1) // 7) // 4 FROM b)))
SELECT DISTINCT customer_id, CAST(g AS INTEGER) AS g, CAST(floor((l - order_date) / (7 * g)) AS INTEGER) AS period FROM cleaned, b, gs
