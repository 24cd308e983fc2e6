-- Order-total outliers by three sigma and 1.5 IQR.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), t AS (SELECT order_id, sum(amount) AS total FROM conformed GROUP BY 1),
s AS (SELECT avg(total) AS mu, stddev_pop(total) AS sd, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM t)
SELECT order_id, total, CAST(abs(total - mu) > 3 * sd AS INTEGER) AS z_outlier,
       CAST(total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1) AS INTEGER) AS iqr_outlier
FROM t, s
