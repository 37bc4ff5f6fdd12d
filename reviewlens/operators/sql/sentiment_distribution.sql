WITH classes AS (
    SELECT product_code, count(*) AS total, unnest(['positive', 'neutral', 'negative']) AS sentiment
    FROM scored_reviews
    GROUP BY product_code
)
SELECT
    product_code, sentiment,
    count(row_id) AS reviews,
    100 * count(row_id) / min(total) AS pct,
    avg(compound) AS avg_compound,
    min(compound) AS min_compound,
    max(compound) AS max_compound
FROM classes LEFT JOIN scored_reviews USING (product_code, sentiment)
GROUP BY product_code, sentiment
