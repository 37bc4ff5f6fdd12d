SELECT
    row_id, term, product_code, idf,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM review_terms JOIN search_vocabulary USING (product_code, term)
WHERE basis = 'cleaned'
