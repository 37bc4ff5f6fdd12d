SELECT text_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS word
FROM segmented_texts
