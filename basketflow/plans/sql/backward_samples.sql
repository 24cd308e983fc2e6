-- Latest qualifying backward split per customer (brute force over splits).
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
b AS (SELECT min(order_date) AS f, max(order_date) AS l FROM cleaned), splits AS (
    SELECT l - CAST(60 + 50 * range AS INTEGER) AS s FROM b, range(0, 200) WHERE l - CAST(60 + 50 * range AS INTEGER) > f + 60
), days AS (SELECT customer_id, order_date, sum(amount) AS amount FROM cleaned GROUP BY 1, 2),
q AS (
    SELECT d.customer_id, sp.s FROM days d CROSS JOIN splits sp GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE d.order_date <= sp.s) >= 2 AND count(*) FILTER (WHERE d.order_date > sp.s) >= 1
), best AS (SELECT customer_id, max(s) AS s FROM q GROUP BY 1),
g AS (
    SELECT d.customer_id, d.order_date, d.order_date - lag(d.order_date) OVER (PARTITION BY d.customer_id ORDER BY d.order_date) AS gap
    FROM days d
), feats AS (
    SELECT bs.customer_id, bs.s,
           max(g.order_date) FILTER (WHERE g.order_date <= bs.s) AS lb, min(g.order_date) FILTER (WHERE g.order_date > bs.s) AS fa,
           count(*) FILTER (WHERE g.order_date <= bs.s) AS f,
           avg(g.gap) FILTER (WHERE g.order_date <= bs.s) AS gm, stddev_samp(g.gap) FILTER (WHERE g.order_date <= bs.s) AS gsd
    FROM best bs JOIN g USING (customer_id) GROUP BY 1, 2
), money AS (
    SELECT bs.customer_id, sum(c.amount) AS m FROM best bs JOIN cleaned c ON c.customer_id = bs.customer_id AND c.order_date <= bs.s GROUP BY 1
)
SELECT customer_id, s AS split_date, CAST(s - lb AS INTEGER) AS r, CAST(f AS INTEGER) AS f, m,
       CAST(round_even(gm, 0) AS INTEGER) AS gap_mean, CAST(round_even(coalesce(gsd, 0), 0) AS INTEGER) AS gap_sd,
       CAST(fa - lb AS INTEGER) AS d, CAST(least(ceil((fa - lb) / 30), 5) AS INTEGER) AS class
FROM feats JOIN money USING (customer_id)
