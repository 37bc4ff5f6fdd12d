SELECT product_code, total_reviews, avg_rating, avg_compound, recommendation_score
FROM product_verdicts
