-- Daily hit rate of served lists at N = 1..19.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), lists AS (SELECT DISTINCT * FROM served_recs),
firstd AS (SELECT min(served_on) AS f FROM lists),
buys AS (SELECT DISTINCT customer_id, order_date, product_id FROM conformed, firstd WHERE order_date >= f),
days AS (SELECT DISTINCT customer_id, order_date FROM buys),
kinds AS (SELECT DISTINCT customer_id, list_kind FROM lists),
cur AS (
    SELECT d.customer_id, k.list_kind, d.order_date,
           (SELECT max(l.served_on) FROM lists l
            WHERE l.customer_id = d.customer_id AND l.list_kind = k.list_kind AND l.served_on <= d.order_date) AS served_on
    FROM days d JOIN kinds k USING (customer_id)
), buyers AS (SELECT * FROM cur WHERE served_on IS NOT NULL),
hit AS (
    SELECT b.customer_id, b.list_kind, b.order_date, min(l.rank) AS hr
    FROM buyers b
    JOIN buys x ON x.customer_id = b.customer_id AND x.order_date = b.order_date
    JOIN lists l ON l.customer_id = b.customer_id AND l.list_kind = b.list_kind AND l.served_on = b.served_on
                AND l.product_id = x.product_id
    GROUP BY 1, 2, 3
), per AS (SELECT b.*, h.hr FROM buyers b LEFT JOIN hit h USING (customer_id, list_kind, order_date)),
ns AS (SELECT range AS n FROM range(1, 20))
SELECT order_date AS purchase_date, list_kind, CAST(n AS INTEGER) AS n, count(*) AS buyers,
       count(*) FILTER (WHERE hr <= n) AS hits, count(*) FILTER (WHERE hr <= n) / count(*) AS hit_rate
FROM per, ns GROUP BY 1, 2, 3
