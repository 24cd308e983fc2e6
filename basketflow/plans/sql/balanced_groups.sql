-- Cohorts cut into near-equal groups of at most 10000 customers.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
, c AS (
    SELECT b.customer_id, coalesce(m.cohort, 'none') AS cohort
    FROM (SELECT DISTINCT customer_id FROM conformed) b LEFT JOIN members m ON m.member_id = b.customer_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY customer_id) - 1 AS pos,
           count(*) OVER (PARTITION BY cohort) AS n FROM c
), p AS (
    SELECT *, CAST(ceil(n / 10000) AS BIGINT) AS g FROM r
), q AS (
    SELECT *, n // g AS q, n - (n // g) * g AS rem FROM p
)
SELECT customer_id, cohort,
       CASE WHEN n <= 10000 THEN cohort
            ELSE cohort || '_' || CAST(CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1)
                                           ELSE rem + (pos - rem * (q + 1)) // q END + 1 AS VARCHAR) END AS group_name
FROM q
