-- Earliest qualifying forward split per customer (brute force over splits).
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
    SELECT f + CAST(20 + 14 * range AS INTEGER) AS s FROM b, range(0, 200) WHERE f + CAST(20 + 14 * range AS INTEGER) <= l
), days AS (SELECT DISTINCT customer_id, order_date FROM cleaned),
q AS (
    SELECT d.customer_id, sp.s FROM days d CROSS JOIN splits sp GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE d.order_date <= sp.s) = 1 AND count(*) FILTER (WHERE d.order_date > sp.s) >= 1
), best AS (SELECT customer_id, min(s) AS s FROM q GROUP BY 1),
fd AS (SELECT customer_id, min(order_date) AS d1 FROM days GROUP BY 1),
sd AS (SELECT d.customer_id, min(d.order_date) AS d2 FROM days d JOIN fd USING (customer_id) WHERE d.order_date > fd.d1 GROUP BY 1),
firstline AS (
    SELECT * FROM (
        SELECT c.customer_id, c.store_id, c.channel,
               row_number() OVER (PARTITION BY c.customer_id ORDER BY c.order_ts, c.line_id) AS rn
        FROM cleaned c JOIN fd ON fd.customer_id = c.customer_id AND c.order_date = fd.d1
    ) WHERE rn = 1
), amt AS (SELECT c.customer_id, sum(c.amount) AS a FROM cleaned c JOIN fd ON fd.customer_id = c.customer_id AND c.order_date = fd.d1 GROUP BY 1)
SELECT customer_id, s AS split_date, CAST(s - d1 AS INTEGER) AS r, CAST(d2 - d1 AS INTEGER) AS d,
       CAST(least(ceil((d2 - d1) / 30), 5) AS INTEGER) AS class, a AS first_amount, store_id, channel
FROM best JOIN fd USING (customer_id) JOIN sd USING (customer_id) JOIN firstline USING (customer_id) JOIN amt USING (customer_id)
