WITH figures AS (
    SELECT
        product_code,
        count(*) AS total_reviews,
        avg(rating_score) AS avg_rating,
        avg(compound) AS avg_compound,
        100 * count(*) FILTER (sentiment = 'positive') / count(*) AS positive_pct,
        100 * count(*) FILTER (sentiment = 'neutral') / count(*) AS neutral_pct,
        100 * count(*) FILTER (sentiment = 'negative') / count(*) AS negative_pct,
        10 * coalesce(avg_rating, 0) + 25 * (avg_compound + 1) AS recommendation_score
    FROM scored_reviews
    GROUP BY product_code
), sides AS (
    SELECT product_code, count(*) FILTER (kind = 'pro') AS pros, count(*) FILTER (kind = 'con') AS cons
    FROM opinion_sentences
    GROUP BY product_code
)
SELECT
    figures.*,
    CASE WHEN positive_pct > 60 THEN 'overwhelmingly positive'
        WHEN positive_pct > 40 THEN 'mostly positive'
        WHEN negative_pct > 40 THEN 'mostly negative'
        ELSE 'mixed' END AS tone,
    CASE WHEN recommendation_score > 75 THEN 'Highly Recommended'
        WHEN recommendation_score > 60 THEN 'Recommended'
        WHEN recommendation_score > 40 THEN 'Consider with Caution'
        ELSE 'Not Recommended' END AS verdict,
    ['Not Recommended', 'Poor', 'Fair', 'Good', 'Excellent'][
        least(floor(recommendation_score / 20), 4)::INT + 1
    ] AS gauge,
    coalesce(pros, 0) AS pros,
    coalesce(cons, 0) AS cons
FROM figures LEFT JOIN sides USING (product_code)
