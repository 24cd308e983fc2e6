-- Precision, NDCG, MRR and coverage of served lists over four weeks.
WITH conformed AS (
    SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, CAST(order_ts AS DATE) AS order_date, order_ts,
           replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS channel,
           store_id, product_id, regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item,
           nullif(regexp_replace(size, '^\s+|\s+$', '', 'g'), '') AS size,
           category_id, quantity, amount, is_main
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), rws AS (SELECT DISTINCT * FROM served_recs),
heads AS (SELECT DISTINCT customer_id, served_on, list_kind FROM rws),
bought AS (SELECT DISTINCT customer_id, order_date, product_id FROM conformed),
inw AS (
    SELECT DISTINCT h.customer_id, h.served_on, h.list_kind, b.product_id
    FROM heads h JOIN bought b ON b.customer_id = h.customer_id
                              AND b.order_date >= h.served_on AND b.order_date < h.served_on + 28
), nb AS (SELECT customer_id, served_on, list_kind, count(*) AS nbought FROM inw GROUP BY ALL),
rel AS (
    SELECT r.customer_id, r.served_on, r.list_kind, count(*) AS nrel, sum(1.0 / log2(r.rank + 1)) AS dcg,
           min(r.rank) AS fr
    FROM rws r JOIN inw i USING (customer_id, served_on, list_kind, product_id)
    WHERE r.rank <= 5 GROUP BY ALL
), per AS (
    SELECT h.list_kind, coalesce(r.nrel, 0) / 5.0 AS p,
           CASE WHEN coalesce(n.nbought, 0) = 0 THEN 0.0
                ELSE coalesce(r.dcg, 0) / list_sum(list_transform(range(1, least(n.nbought, 5) + 1), lambda x: 1.0 / log2(x + 1)))
           END AS ndcg,
           CASE WHEN r.fr IS NULL THEN 0.0 ELSE 1.0 / r.fr END AS rr
    FROM heads h LEFT JOIN rel r USING (customer_id, served_on, list_kind)
    LEFT JOIN nb n USING (customer_id, served_on, list_kind)
), cov AS (
    SELECT list_kind, count(DISTINCT product_id) AS served FROM rws WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT per.list_kind, count(*) AS lists, avg(p) AS precision_at_5, avg(ndcg) AS ndcg_at_5, avg(rr) AS mrr,
       coalesce(max(cov.served), 0) / (SELECT count(*) FROM products) AS coverage
FROM per LEFT JOIN cov USING (list_kind) GROUP BY per.list_kind
