-- The index of the reviews without a link, as if the others had never been in it.
WITH kept AS (
    SELECT row_id, count(*) OVER (PARTITION BY product_code) AS total
    FROM dedup_reviews
    WHERE NOT regexp_matches(review, '(?i)https?://|www\.')
), uses AS (
    SELECT * FROM review_terms JOIN kept USING (row_id) WHERE basis = 'cleaned'
), chosen AS (
    SELECT product_code, term, ln((1 + total) / (1 + count(*))) + 1 AS idf
    FROM uses
    GROUP BY product_code, term, total
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY sum(term_count) DESC, term) <= 5000
)
SELECT
    row_id, term, product_code, idf,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM uses JOIN chosen USING (product_code, term)
