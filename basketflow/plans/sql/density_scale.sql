-- Density scaling over the dense customer-item matrix.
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
)
, custs AS (SELECT DISTINCT customer_id FROM matrix), items AS (SELECT DISTINCT item FROM matrix),
dense AS (
    SELECT c.customer_id, i.item, coalesce(m.quantity, 0) AS x
    FROM custs c CROSS JOIN items i LEFT JOIN matrix m ON m.customer_id = c.customer_id AND m.item = i.item
), st AS (SELECT item, avg(x) AS mu, stddev_samp(x) AS sigma FROM dense GROUP BY item),
rho AS (
    SELECT d.item, avg(CASE WHEN d.x >= s.mu - 2.25 * s.sigma AND d.x <= s.mu + 2.25 * s.sigma THEN 1.0 ELSE 0.0 END) AS rho
    FROM dense d JOIN st s USING (item) GROUP BY d.item
)
SELECT m.customer_id, m.item, m.quantity AS x,
       CASE WHEN s.sigma = 0 THEN 0.0 ELSE (m.quantity - s.mu + 2.25 * s.mu) / (2 * 2.25 * s.sigma) * r.rho END AS scaled,
       CASE WHEN s.sigma = 0 THEN 0.0 ELSE (0 - s.mu + 2.25 * s.mu) / (2 * 2.25 * s.sigma) * r.rho END AS zero_value
FROM matrix m JOIN st s USING (item) JOIN rho r USING (item)
