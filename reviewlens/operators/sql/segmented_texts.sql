WITH lists AS (
    SELECT
        text_id,
        list(sentence ORDER BY sentence_no) AS sentences,
        flatten(list(tokens ORDER BY sentence_no)) AS tokens
    FROM text_sentences
    GROUP BY text_id
)
SELECT c.*, coalesce(sentences, []) AS sentences, coalesce(tokens, []) AS tokens
FROM cleaned_texts AS c LEFT JOIN lists USING (text_id)
