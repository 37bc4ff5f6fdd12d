SELECT row_id, token_no, word, tag FROM tagged_tokens
