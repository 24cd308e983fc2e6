-- Current active streaks over the full period grid.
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
b AS (SELECT min(order_date) AS f, max(order_date) AS l FROM cleaned), gs AS (SELECT range AS g FROM range(1, (SELECT ((l - f + 1) // 7) // 4 FROM b))),
act AS (
    SELECT DISTINCT customer_id, g, CAST(floor((l - order_date) / (7 * g)) AS INTEGER) AS period FROM cleaned, b, gs
), np AS (SELECT g, (l - f) // (7 * g) + 1 AS periods FROM gs, b),
custs AS (SELECT DISTINCT customer_id FROM cleaned),
grid AS (
    SELECT c.customer_id, n.g, p.range AS period, n.periods,
           EXISTS (SELECT 1 FROM act a WHERE a.customer_id = c.customer_id AND a.g = n.g AND a.period = p.range) AS active
    FROM custs c CROSS JOIN np n CROSS JOIN LATERAL (SELECT range FROM range(0, n.periods)) p
), inactive AS (
    SELECT customer_id, g, period, periods,
           coalesce(lead(period) OVER (PARTITION BY customer_id, g ORDER BY period), periods) - period - 1 AS L
    FROM grid WHERE NOT active
), hist AS (SELECT g, L, count(*) AS cnt FROM inactive GROUP BY 1, 2),
mx AS (SELECT g, max(L) AS m FROM hist GROUP BY 1),
ks AS (SELECT g, k.range AS k FROM mx CROSS JOIN LATERAL (SELECT range FROM range(0, mx.m + 1)) k),
cont AS (
    SELECT ks.g, ks.k, sum(CASE WHEN h.L >= ks.k THEN h.cnt ELSE 0 END) AS runs_ge,
           sum(CASE WHEN h.L > ks.k THEN h.cnt ELSE 0 END) AS runs_gt
    FROM ks JOIN hist h USING (g) GROUP BY 1, 2
), cur AS (
    SELECT customer_id, g, coalesce((SELECT min(i.period) FROM inactive i WHERE i.customer_id = x.customer_id AND i.g = x.g), max(periods)) AS streak
    FROM grid x GROUP BY customer_id, g
)
SELECT customer_id, CAST(g AS INTEGER) AS g, CAST(streak AS INTEGER) AS streak FROM cur WHERE streak >= 1
