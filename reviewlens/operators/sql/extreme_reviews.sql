SELECT
    product_code, sentiment,
    row_number() OVER (
        PARTITION BY product_code, sentiment
        ORDER BY CASE sentiment WHEN 'positive' THEN -compound WHEN 'negative' THEN compound END, row_id
    )::INT AS rank_no,
    row_id, compound,
    substring(review, 1, 100) || '...' AS preview
FROM scored_reviews
QUALIFY rank_no <= 5
