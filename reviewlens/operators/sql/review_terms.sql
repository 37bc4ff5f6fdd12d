-- How often each review uses each content word and pair of them, read from either text column.
WITH cut AS (
    SELECT row_id, product_code, 'cleaned' AS basis, regexp_extract_all(cleaned_text, '\w\w+') AS words
    FROM preprocess_reviews
    UNION ALL
    SELECT row_id, product_code, 'lemmatized', regexp_extract_all(lemmatized_text, '\w\w+')
    FROM preprocess_reviews
), uses AS (
    SELECT row_id, product_code, basis, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM cut
), content AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY row_id, basis ORDER BY place) AS pair
    FROM uses ANTI JOIN english_stop_words USING (word)
)
SELECT row_id, product_code, basis, term, count(*)::INT AS term_count
FROM (SELECT *, unnest([word, pair]) AS term FROM content)
WHERE term IS NOT NULL
GROUP BY ALL
