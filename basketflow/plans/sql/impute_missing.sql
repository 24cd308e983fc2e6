-- Gender marker and nearest-smaller-id donor birth years.
WITH d AS (
    SELECT m.*, (SELECT x.birth_year FROM members x
                 WHERE x.home_store_id = m.home_store_id AND x.member_id < m.member_id AND x.birth_year BETWEEN 1920 AND 2012
                 ORDER BY x.member_id DESC LIMIT 1) AS donor
    FROM members m
)
SELECT member_id,
       CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F' WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M'
            ELSE 'unknown' END AS gender_filled,
       CAST(CASE WHEN birth_year BETWEEN 1920 AND 2012 THEN birth_year ELSE donor END AS INTEGER) AS birth_year_filled,
       CASE WHEN coalesce(birth_year BETWEEN 1920 AND 2012, false) THEN 0 WHEN donor IS NOT NULL THEN 1 ELSE 0 END AS imputed
FROM d
