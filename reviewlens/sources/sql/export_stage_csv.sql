SELECT
    row_id, product_code, review, rating_score, date_parsed, cleaned_text,
    if(tokens = [], '[]', '[''' || array_to_string(tokens, ''', ''') || ''']') AS tokens_text,
    tokens, lemmatized_tokens
FROM preprocess_reviews
