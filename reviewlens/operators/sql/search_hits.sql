-- Each hit with its question, its review, and the review's sentences from most relevant to least.
WITH ordered AS (
    SELECT
        question_id, row_id,
        list(sentence ORDER BY len(list_intersect(s.tokens, query_words)) DESC, sentence_no) AS relevant
    FROM search_reviews
    JOIN route_questions USING (question_id)
    JOIN prepared_reviews USING (row_id)
    JOIN text_sentences AS s USING (text_id)
    GROUP BY question_id, row_id
)
SELECT *
FROM search_reviews
JOIN route_questions USING (question_id)
JOIN scored_reviews USING (row_id)
LEFT JOIN ordered USING (question_id, row_id)
