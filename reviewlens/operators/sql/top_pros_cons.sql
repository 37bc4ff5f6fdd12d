WITH phrases AS (
    SELECT *, regexp_replace(sentence, '^(the|this|it|product) ', '') AS phrase
    FROM pros_cons_sentences
)
SELECT
    product_code, kind,
    row_number() OVER (
        PARTITION BY product_code, kind ORDER BY count(*) DESC, min([row_id, sentence_no])
    )::INT AS rank_no,
    phrase,
    count(*) AS mentions
FROM phrases
WHERE length(phrase) > 10
GROUP BY product_code, kind, phrase
QUALIFY rank_no <= 15
