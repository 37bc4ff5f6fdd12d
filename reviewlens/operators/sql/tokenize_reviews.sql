SELECT row_id, tokens, len(tokens)::INT AS token_count FROM segmented_rows
