WITH loaded AS (
    SELECT
        product_code,
        count(*) AS raw_rows,
        count(rating_score) AS valid_ratings,
        avg(rating_score) AS avg_rating,
        count(date_parsed) AS valid_dates,
        min(date_parsed) AS first_date,
        max(date_parsed) AS last_date,
        count(*) FILTER (row_id NOT IN (SELECT row_id FROM rows_with_text)) AS missing_rows
    FROM reviews JOIN parse_ratings_and_dates USING (row_id)
    GROUP BY product_code
), kept AS (
    SELECT
        product_code,
        count(*) AS survivors,
        avg(token_count) AS avg_tokens,
        avg(len(tokens_no_stopwords)) AS avg_content_tokens,
        avg(sentence_count) AS avg_sentences,
        avg(length(lemmatized_text)) AS avg_length
    FROM preprocess_reviews
    GROUP BY product_code
)
SELECT
    loaded.*,
    raw_rows - missing_rows - coalesce(survivors, 0) AS duplicate_rows,
    coalesce(survivors, 0) AS kept_rows,
    avg_tokens, avg_content_tokens, avg_sentences, avg_length,
    100 * (avg_tokens - avg_content_tokens) / nullif(avg_tokens, 0) AS reduction_pct
FROM loaded LEFT JOIN kept USING (product_code)
