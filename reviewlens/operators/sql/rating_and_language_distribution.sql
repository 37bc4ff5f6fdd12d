WITH facets AS (
    SELECT product_code, 'rating' AS facet, rating_score::VARCHAR AS facet_value
    FROM prepared_reviews
    WHERE rating_score IS NOT NULL
    UNION ALL
    SELECT product_code, 'language', p.language FROM prepared_reviews AS p
)
SELECT
    product_code, facet, facet_value,
    count(*) AS reviews,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY product_code, facet) AS pct
FROM facets
GROUP BY product_code, facet, facet_value
