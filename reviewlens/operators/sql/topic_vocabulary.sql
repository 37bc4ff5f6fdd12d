SELECT
    term,
    sum(term_count)::BIGINT AS occurrences,
    count(*) AS doc_count,
    ln((1 + (SELECT count(*) FROM dedup_reviews)) / (1 + count(*))) + 1 AS idf
FROM review_terms
WHERE basis = 'lemmatized'
GROUP BY term
HAVING count(*) BETWEEN 2 AND 0.8 * (SELECT count(*) FROM dedup_reviews)
ORDER BY occurrences DESC, term
LIMIT 1000
