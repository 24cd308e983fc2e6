-- Churn flags at as_of 2025-01-01 over conformed purchase lines.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, customer_id, CAST(order_ts AS DATE) AS order_date
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
days AS (
    SELECT DISTINCT customer_id, order_date FROM lines WHERE order_date <= DATE '2025-01-01'
),
gaps AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap_days,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS gap_no
    FROM days
),
ranked AS (
    SELECT gap_no AS n, gap_days,
           row_number() OVER (PARTITION BY gap_no ORDER BY gap_days) - 1 AS idx,
           count(*) OVER (PARTITION BY gap_no) AS c
    FROM gaps WHERE gap_days IS NOT NULL
),
lookup AS (
    SELECT n, CASE WHEN n > 15 AND gap_days < 10 THEN 10 ELSE gap_days END AS return_days
    FROM ranked WHERE idx = floor(0.95 * c)
),
cust AS (
    SELECT customer_id, count(*) AS purchase_days, coalesce(max(gap_days), 0) AS longest,
           DATE '2025-01-01' - max(order_date) AS recency
    FROM gaps GROUP BY customer_id
),
crit AS (
    SELECT c.customer_id, c.purchase_days, c.recency,
           greatest(c.longest, coalesce(l.return_days, c.longest)) AS critical_days
    FROM cust c LEFT JOIN lookup l ON l.n = c.purchase_days
),
days_out AS (
    SELECT customer_id, purchase_days, recency, critical_days,
           CAST(round_even(critical_days * 0.8, 0) AS INTEGER) AS alert_days,
           CAST(round_even(critical_days * 1.2, 0) AS INTEGER) AS churn_days
    FROM crit
)
SELECT customer_id, CAST(purchase_days AS INTEGER) AS purchase_days, CAST(recency AS INTEGER) AS recency,
       alert_days, CAST(critical_days AS INTEGER) AS critical_days, churn_days,
       CAST(recency >= alert_days AS INTEGER) AS alert,
       CAST(recency >= critical_days AS INTEGER) AS critical,
       CAST(recency >= churn_days AS INTEGER) AS churn
FROM days_out
