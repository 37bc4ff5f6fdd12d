WITH kept AS (
    SELECT
        *,
        (question_type = 'positive' AND sentiment = 'positive')
            OR (question_type IN ('negative', 'problem') AND sentiment = 'negative') AS fits
    FROM search_hits AS h
    WHERE h.mode = 'detail'
    QUALIFY fits = bool_or(fits) OVER (PARTITION BY question_id)
)
SELECT
    question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY rank_no)::INT AS answer_no,
    question_type, row_id, score, rating_score,
    CASE WHEN rating_score IS NOT NULL THEN
        rpad(repeat('★', floor(least(rating_score, 5))::INT), 5, '☆')
    END AS stars,
    sentiment,
    if(sentence_count <= 2, cleaned_text, array_to_string(relevant[:2], ' ')) AS excerpt
FROM kept
QUALIFY answer_no <= 5
