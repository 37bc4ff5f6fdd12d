WITH rated AS (
    SELECT
        product_code, sentiment, rating_score,
        quantile_cont(rating_score, [0.25, 0.5, 0.75]) OVER (PARTITION BY product_code, sentiment) AS q,
        rating_score BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS fenced
    FROM scored_reviews
    WHERE rating_score IS NOT NULL
)
SELECT
    product_code, sentiment,
    count(*) AS reviews,
    q[1] AS q1, q[2] AS median, q[3] AS q3,
    least(min(rating_score) FILTER (fenced), q[1]) AS whisker_low,
    greatest(max(rating_score) FILTER (fenced), q[3]) AS whisker_high,
    count(*) FILTER (NOT fenced) AS outliers
FROM rated
GROUP BY product_code, sentiment, q
