SELECT
    row_id, product_code, token_no, word,
    CASE WHEN pos_tag IS NOT NULL THEN pos_tag
        WHEN word = ',' THEN ','
        WHEN NOT regexp_matches(word, '[a-z0-9]') THEN '.'
        WHEN NOT regexp_matches(word, '[a-z]') THEN 'CD'
        WHEN word LIKE '%ing' THEN 'VBG'
        WHEN word LIKE '%ed' THEN 'VBD'
        WHEN word LIKE '%ly' THEN 'RB'
        WHEN word LIKE '%s' THEN 'NNS'
        ELSE 'NN' END AS tag
FROM prepared_reviews JOIN text_tokens USING (text_id) LEFT JOIN word_forms USING (word)
