SELECT
    *,
    CASE WHEN rating_score >= 4 THEN 2 WHEN rating_score > 2 THEN 1 WHEN rating_score <= 2 THEN 0 END
        AS sentiment_label
FROM prepared_reviews JOIN scored_texts USING (text_id)
