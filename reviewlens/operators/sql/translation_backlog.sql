WITH failures AS (
    SELECT source_text, count(DISTINCT translated_at) AS attempts
    FROM translations
    WHERE source_lang = 'hi' AND translated_text IS NULL
    GROUP BY source_text
)
SELECT
    original_text AS source_text,
    count(*) AS review_rows,
    min(row_id) AS first_row_id,
    coalesce(min(attempts), 0) AS failed_attempts
FROM translate_reviews AS t LEFT JOIN failures AS f ON f.source_text = original_text
WHERE t.language = 'hi' AND NOT translated
GROUP BY original_text
