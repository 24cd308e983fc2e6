-- One review per user, month and text, the earliest.
WITH u AS (
    SELECT review_id AS review_key, user_name, content AS text, score AS rating, "at" AS review_ts, app,
           'android' AS platform
    FROM android_reviews
    UNION ALL
    SELECT NULL, user_name, review, rating,
           CASE WHEN regexp_matches(CASE WHEN length(date) = 17 THEN '20' || date ELSE date END,
                                    '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_strptime(CASE WHEN length(date) = 17 THEN '20' || date ELSE date END, '%Y-%m-%d %H:%M:%S')
           END,
           app, 'ios'
    FROM ios_reviews
), dated AS (
    SELECT coalesce(review_key, 'ios-' || substr(sha256(concat_ws(chr(1), user_name, strftime(review_ts, '%Y-%m'), text)), 1, 24)) AS review_key,
           user_name, text, rating, review_ts, strftime(review_ts, '%Y-%m') AS month, app, platform
    FROM u
    WHERE text IS NOT NULL AND trim(regexp_replace(text, '\s', ' ', 'g')) <> '' AND review_ts IS NOT NULL
), pfx AS (
    SELECT DISTINCT lower(replace(replace(strip_accents(term), 'đ', 'd'), 'Đ', 'D')) AS t FROM lexicon WHERE kind = 'spam_prefix'
), usr AS (
    SELECT DISTINCT lower(replace(replace(strip_accents(term), 'đ', 'd'), 'Đ', 'D')) AS t FROM lexicon WHERE kind = 'spam_user'
), reasoned AS (
    SELECT d.*,
           CASE WHEN EXISTS (SELECT 1 FROM pfx WHERE starts_with(lower(replace(replace(strip_accents(regexp_replace(d.text, '^\s+', '')), 'đ', 'd'), 'Đ', 'D')), pfx.t)) THEN 'text'
                WHEN EXISTS (SELECT 1 FROM pfx WHERE starts_with(lower(replace(replace(strip_accents(regexp_replace(d.user_name, '^\s+', '')), 'đ', 'd'), 'Đ', 'D')), pfx.t)) THEN 'user'
                WHEN lower(replace(replace(strip_accents(regexp_replace(d.user_name, '^\s+', '')), 'đ', 'd'), 'Đ', 'D')) IN (SELECT t FROM usr) THEN 'anonymous'
           END AS reason
    FROM dated d
)
SELECT user_name, month, text, review_ts, platform, app, rating, cnt AS count FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name, month, text ORDER BY review_ts, platform, review_key) AS rn,
           count(*) OVER (PARTITION BY user_name, month, text) AS cnt
    FROM dated
) WHERE rn = 1
