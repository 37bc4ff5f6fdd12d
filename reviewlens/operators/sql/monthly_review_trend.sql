SELECT
    product_code,
    date_trunc('month', date_parsed)::DATE AS month_start,
    count(*) AS reviews,
    avg(rating_score) AS avg_rating,
    avg(compound) AS avg_compound,
    100 * count(*) FILTER (sentiment = 'negative') / count(*) AS negative_pct
FROM scored_reviews
WHERE date_parsed IS NOT NULL
GROUP BY product_code, month_start
