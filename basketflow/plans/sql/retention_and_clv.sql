-- Monthly churn, retention and lifetime value.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), act AS (
    SELECT customer_id, date_trunc('month', order_date) AS mo, sum(amount) AS amt FROM conformed GROUP BY 1, 2
), pm AS (SELECT mo, count(*) AS e, sum(amt) AS rev FROM act GROUP BY 1),
x AS (
    SELECT p.mo, p.e, p.rev,
           coalesce((SELECT q.e FROM pm q WHERE q.mo = p.mo - INTERVAL 1 MONTH), 0) AS s,
           (SELECT count(*) FROM act a JOIN act b ON a.customer_id = b.customer_id AND b.mo = a.mo - INTERVAL 1 MONTH
            WHERE a.mo = p.mo) AS kept
    FROM pm p
)
SELECT strftime(mo, '%Y-%m') AS month, s AS start_customers, e - kept AS new_customers, e AS end_customers,
       CASE WHEN s = 0 THEN NULL ELSE (s + (e - kept) - e) / s END AS churn_rate,
       CASE WHEN s = 0 THEN NULL ELSE 1 - (s + (e - kept) - e) / s END AS retention,
       CASE WHEN s = 0 THEN NULL ELSE (rev / e) * (1 - (s + (e - kept) - e) / s) / (1.01 - (1 - (s + (e - kept) - e) / s)) END AS clv
FROM x
