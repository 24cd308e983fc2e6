-- Sales channels with their codes.
SELECT channel, CASE channel WHEN 'in_store' THEN '1' WHEN 'pickup' THEN '2' WHEN 'delivery_app' THEN '3' WHEN 'delivery_partner' THEN '4'
                ELSE channel END AS code, count(*) AS lines
FROM (SELECT DISTINCT ON (line_id) replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel
      FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
GROUP BY channel
