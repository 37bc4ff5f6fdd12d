SELECT
    text_id, row_id, product_code, reviewer, colour, title, rating_score, date_parsed, t.language,
    original_text, t.review, cleaned_text,
    tokens, len(tokens)::INT AS token_count,
    sentences, len(sentences)::INT AS sentence_count
FROM reviews
SEMI JOIN dedup_reviews USING (row_id)
JOIN parse_ratings_and_dates USING (row_id)
JOIN translate_reviews AS t USING (row_id)
JOIN segmented_texts ON text = t.review
