SELECT
    row_id,
    generate_subscripts(lemmatized_tokens, 1) AS place,
    unnest(lemmatized_tokens) AS word,
    unnest(lemmatized_tokens[2:]) AS next_word
FROM preprocess_reviews
