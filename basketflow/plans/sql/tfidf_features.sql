-- TF-IDF weights of 1- to 5-word terms over clean reviews.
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
), clean AS (
    SELECT * EXCLUDE (rn, cnt) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_name, month, text ORDER BY review_ts, platform, review_key) AS rn,
               count(*) OVER (PARTITION BY user_name, month, text) AS cnt
        FROM reasoned WHERE reason IS NULL
    ) WHERE rn = 1
), stopl AS (SELECT list(DISTINCT term) AS s FROM lexicon WHERE kind = 'stop'),
toks AS (
    SELECT review_key,
           list_filter(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]{2,}'), lambda t: NOT list_contains(s, t)) AS t
    FROM clean, stopl
), grams AS (
    SELECT review_key, array_to_string(t[i:i + k - 1], ' ') AS term
    FROM toks, range(1, 6) kk(k), LATERAL (SELECT unnest(range(1, len(t) - k + 2)) AS i)
    WHERE len(t) >= k
), tf AS (SELECT review_key, term, count(*) AS tf FROM grams GROUP BY 1, 2),
nd AS (SELECT count(*) AS n FROM clean),
per AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY 1),
vocab AS (
    SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM per, nd
    WHERE df >= 3 AND df <= 0.7 * n ORDER BY total DESC, term LIMIT 1000
), w AS (SELECT tf.review_key, tf.term, tf.tf * v.idf AS w FROM tf JOIN vocab v USING (term))
SELECT review_key, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_key)) AS weight FROM w
