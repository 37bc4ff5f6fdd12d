SELECT
    row_id, product_code, rating_score, neg_share, neu_share, pos_share, compound, sentiment,
    sentiment_label
FROM scored_reviews
