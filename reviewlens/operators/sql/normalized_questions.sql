SELECT DISTINCT
    question_id, product_code, asked_at,
    regexp_replace(lower(coalesce(question, '')), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS q
FROM questions
