WITH sizes AS (
    SELECT product_code, count(*) AS total FROM dedup_reviews GROUP BY product_code
)
SELECT product_code, term, ln((1 + total) / (1 + count(*))) + 1 AS idf
FROM review_terms JOIN sizes USING (product_code)
WHERE basis = 'cleaned'
GROUP BY product_code, term, total
HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY sum(term_count) DESC, term) <= 5000
