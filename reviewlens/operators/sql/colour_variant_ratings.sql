SELECT
    product_code,
    regexp_replace(lower(coalesce(colour, '')), '[^\pL\p{Nd}]', '', 'g') AS colour_key,
    count(*) AS reviews,
    count(DISTINCT colour) AS spellings,
    avg(rating_score) AS avg_rating,
    avg(compound) AS avg_compound
FROM scored_reviews
GROUP BY product_code, colour_key
