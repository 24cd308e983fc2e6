-- Buyers and revenue per month of first purchase and month since.
WITH bought AS (
    SELECT customer_id, date_trunc('month', order_date) AS mo, sum(amount) AS amt
    FROM (SELECT DISTINCT ON (line_id) customer_id, CAST(order_ts AS DATE) AS order_date, quantity, amount
          FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
    WHERE quantity > 0 GROUP BY 1, 2
),
firsts AS (SELECT customer_id, min(mo) AS first_mo FROM bought GROUP BY 1),
sizes AS (SELECT first_mo, count(*) AS customers FROM firsts GROUP BY 1),
spine AS (
    SELECT first_mo, customers, unnest(range(0, datediff('month', first_mo, (SELECT max(mo) FROM bought)) + 1)) AS since FROM sizes
),
cells AS (
    SELECT first_mo, datediff('month', first_mo, mo) AS since, count(*) AS active, sum(amt) AS amt
    FROM bought JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(first_mo, '%Y-%m') AS first_month, CAST(since AS INTEGER) AS months_since, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS share, coalesce(amt, 0) AS amount
FROM spine LEFT JOIN cells USING (first_mo, since)
