-- Lower-cased review text with contractions expanded.
WITH a AS (SELECT DISTINCT ON (review_id) * FROM android_reviews), rules AS (
    SELECT term, min(replacement) AS rep FROM lexicon WHERE kind = 'contraction' AND replacement IS NOT NULL GROUP BY term
), ordered AS (SELECT list({'p': term, 'r': rep} ORDER BY length(term) DESC, term) AS rs FROM rules)
SELECT review_id, list_reduce(list_prepend({'p': '', 'r': regexp_replace(lower(content), '[‘’ʼ]', '''', 'g')}, (SELECT rs FROM ordered)), lambda acc, x: {'p': '', 'r': replace(acc.r, x.p, x.r)}).r AS text FROM a WHERE content IS NOT NULL
