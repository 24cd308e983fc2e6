-- Rows dropped per reason while conforming raw lines.
WITH d AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT (SELECT count(*) FROM order_lines) AS raw_rows,
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM d) AS replayed_copies,
       count(*) FILTER (WHERE customer_id IS NULL) AS no_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND product_id IS NULL) AS no_product,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND product_id IS NOT NULL) AS kept
FROM d
