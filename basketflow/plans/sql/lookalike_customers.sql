-- Non-champions closest to the champions cohort.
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
), custs AS (SELECT DISTINCT customer_id FROM matrix), items AS (SELECT DISTINCT item FROM matrix),
dense AS (
    SELECT c.customer_id, i.item, coalesce(m.quantity, 0) AS x
    FROM custs c CROSS JOIN items i LEFT JOIN matrix m ON m.customer_id = c.customer_id AND m.item = i.item
), st AS (SELECT item, avg(x) AS mu, stddev_samp(x) AS sigma FROM dense GROUP BY item),
rho AS (
    SELECT d.item, avg(CASE WHEN d.x >= s.mu - 2.25 * s.sigma AND d.x <= s.mu + 2.25 * s.sigma THEN 1.0 ELSE 0.0 END) AS rho
    FROM dense d JOIN st s USING (item) GROUP BY d.item
), vec AS (
    SELECT m.customer_id, m.item,
           CASE WHEN s.sigma = 0 THEN 0.0 ELSE m.quantity * r.rho / (2 * 2.25 * s.sigma) END AS v
    FROM matrix m JOIN st s USING (item) JOIN rho r USING (item)
), norms AS (SELECT c.customer_id, coalesce(sum(v.v * v.v), 0) AS nn FROM custs c LEFT JOIN vec v USING (customer_id) GROUP BY 1),
dots AS (
    SELECT a.customer_id AS u, b.customer_id AS w, sum(a.v * b.v) AS dot
    FROM vec a JOIN vec b ON a.item = b.item AND a.customer_id <> b.customer_id GROUP BY 1, 2
), dist AS (
    SELECT a.customer_id AS customer_id, b.customer_id AS neighbour_id,
           round(sqrt(greatest(a.nn + b.nn - 2 * coalesce(d.dot, 0), 0)), 6) AS distance
    FROM norms a JOIN norms b ON a.customer_id <> b.customer_id
    LEFT JOIN dots d ON d.u = a.customer_id AND d.w = b.customer_id
), unused AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance, neighbour_id) AS rank FROM dist
    ) WHERE rank <= 70
), seeds AS (
    SELECT c.customer_id FROM custs c JOIN members m ON m.member_id = c.customer_id WHERE m.cohort = 'champions'
), best AS (
    SELECT * FROM (
        SELECT d.customer_id, d.neighbour_id AS nearest_seed, d.distance,
               row_number() OVER (PARTITION BY d.customer_id ORDER BY d.distance, d.neighbour_id) AS r
        FROM dist d
        WHERE d.neighbour_id IN (SELECT customer_id FROM seeds) AND d.customer_id NOT IN (SELECT customer_id FROM seeds)
    ) WHERE r = 1
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, nearest_seed, distance FROM (
    SELECT *, row_number() OVER (ORDER BY distance, customer_id) AS rank FROM best
) WHERE rank <= 1000
