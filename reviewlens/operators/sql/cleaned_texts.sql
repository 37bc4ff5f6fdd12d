-- Every raw or translated text, numbered, with its cleaned form.
WITH texts AS (
    SELECT coalesce(review, '') AS text FROM reviews
    UNION
    SELECT translated_text FROM translations WHERE translated_text IS NOT NULL
)
SELECT
    row_number() OVER (ORDER BY text) AS text_id,
    text,
    text.regexp_replace('<[^>\n]*>', '', 'g')
        .regexp_replace('(http|www[^\n])[^\t-\r\x85\pZ]+', '', 'g')
        .regexp_replace('[^a-zA-Z0-9.,!?\t-\r\x85\pZ]', '', 'g')
        .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g')
        .trim()
        .lower() AS cleaned_text
FROM texts
