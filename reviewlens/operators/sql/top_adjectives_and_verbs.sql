SELECT
    product_code,
    if(tag LIKE 'JJ%', 'adjective', 'verb') AS word_class,
    row_number() OVER (
        PARTITION BY product_code, word_class ORDER BY count(*) DESC, min([row_id, token_no])
    )::INT AS rank_no,
    word,
    count(*) AS occurrences
FROM tagged_tokens
WHERE tag LIKE 'JJ%' OR tag LIKE 'VB%'
GROUP BY product_code, word_class, word
QUALIFY rank_no <= 20
