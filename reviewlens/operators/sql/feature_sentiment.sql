WITH mentioned AS (
    SELECT row_id, feature, count(*) AS uses FROM feature_mentions GROUP BY ALL
), per_review AS (
    SELECT
        row_id, feature, uses,
        count(*) FILTER (kind = 'pro' AND list_contains(tokens, feature)) AS pros,
        count(*) FILTER (kind = 'con' AND list_contains(tokens, feature)) AS cons
    FROM mentioned LEFT JOIN opinion_sentences USING (row_id)
    GROUP BY row_id, feature, uses
)
SELECT
    product_code, feature,
    sum(uses)::BIGINT AS mentions,
    count(*) AS reviews,
    avg(compound) AS avg_compound,
    avg(rating_score) AS avg_rating,
    sum(pros)::BIGINT AS pro_sentences,
    sum(cons)::BIGINT AS con_sentences
FROM per_review JOIN scored_reviews USING (row_id)
GROUP BY product_code, feature
