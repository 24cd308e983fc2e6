-- 70/15/15 split per label by MD5 order.
WITH one AS (
    SELECT review_id, min(label) AS label FROM review_labels GROUP BY 1 HAVING count(DISTINCT label) = 1
), r AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5(review_id || ':0'), review_id) - 1 AS pos,
           count(*) OVER (PARTITION BY label) AS n
    FROM one
)
SELECT review_id, label,
       CASE WHEN pos < round_even(0.7 * n, 0) THEN 'train'
            WHEN pos < round_even(0.7 * n, 0) + round_even(0.15 * n, 0) THEN 'validation' ELSE 'test' END AS split
FROM r
