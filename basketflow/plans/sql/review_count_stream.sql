-- Monthly review counts and mean rating per app after first-arrival deduplication.
WITH r AS (
    SELECT *, strftime("at", '%Y-%m') AS month FROM android_reviews WHERE content IS NOT NULL AND content <> ''
), f AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_name, month, content ORDER BY "at", review_id) AS rn FROM r
    ) WHERE rn = 1
)
SELECT app, month, count(*) AS reviews, avg(score) AS mean_rating FROM f GROUP BY 1, 2
