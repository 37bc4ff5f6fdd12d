SELECT
    row_id, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM review_terms JOIN topic_vocabulary USING (term)
WHERE basis = 'lemmatized'
