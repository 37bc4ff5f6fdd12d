WITH asked AS (
    SELECT question_id, product_code, [w FOR w IN query_words IF length(w) > 1] AS words
    FROM normalized_questions JOIN route_questions AS r USING (question_id)
    WHERE r.mode != 'none'
), asked_terms AS (
    SELECT
        question_id, product_code,
        unnest(words || [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]) AS term
    FROM asked
), asked_weights AS (
    SELECT
        question_id, product_code, term,
        count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY question_id)) AS weight
    FROM asked_terms JOIN search_vocabulary USING (product_code, term)
    GROUP BY question_id, product_code, term, idf
), matched AS (
    SELECT question_id, row_id, sum(q.weight * d.weight) AS cosine
    FROM asked_weights AS q JOIN build_search_index AS d USING (product_code, term)
    GROUP BY question_id, row_id
)
SELECT
    question_id,
    row_number() OVER (
        PARTITION BY question_id ORDER BY round(coalesce(cosine, 0), 9) DESC, row_id
    )::INT AS rank_no,
    row_id,
    coalesce(cosine, 0) AS score
FROM asked JOIN dedup_reviews USING (product_code) LEFT JOIN matched USING (question_id, row_id)
QUALIFY rank_no <= 10
