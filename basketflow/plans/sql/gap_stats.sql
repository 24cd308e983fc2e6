-- Whole-day gap mean and deviation.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), gaps AS (
    SELECT customer_id, order_date,
           CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS gap_days,
           CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS INTEGER) AS gap_no,
           lines, amount
    FROM (SELECT customer_id, order_date, count(*) AS lines, sum(amount) AS amount
          FROM conformed WHERE order_date <= DATE '2025-01-01' GROUP BY 1, 2)
)
SELECT customer_id, CAST(count(*) AS INTEGER) AS gaps, CAST(round_even(avg(gap_days), 0) AS INTEGER) AS gap_mean,
       CAST(round_even(coalesce(stddev_samp(gap_days), 0), 0) AS INTEGER) AS gap_sd
FROM gaps WHERE gap_days IS NOT NULL GROUP BY customer_id
