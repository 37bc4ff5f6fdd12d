-- The sentences of every text, each with its tokens.
WITH cut AS (
    SELECT text_id, cleaned_text.regexp_replace('([!?]|[^.]\.) ', '\1|', 'g').split('|') AS parts
    FROM cleaned_texts
    WHERE cleaned_text != ''
), numbered AS (
    SELECT text_id, (generate_subscripts(parts, 1) - 1)::INT AS sentence_no, unnest(parts) AS sentence
    FROM cut
)
SELECT
    *,
    sentence.regexp_replace('(\.+)$', ' \1')
        .regexp_replace(',([0-9])', '#\1', 'g')
        .regexp_replace('([!?,])', ' \1 ', 'g')
        .replace('#', ',')
        .regexp_extract_all('[^ ]+') AS tokens
FROM numbered
