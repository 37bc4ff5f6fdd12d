WITH latest AS (
    SELECT source_text, first(translated_text ORDER BY translated_at DESC, translated_text) AS english
    FROM translations
    WHERE source_lang = 'hi' AND translated_text IS NOT NULL
    GROUP BY source_text
)
SELECT
    row_id,
    d.language,
    r.review AS original_text,
    coalesce(english, r.review) AS review,
    english IS NOT NULL AS translated
FROM reviews AS r
JOIN detect_review_language AS d USING (row_id)
LEFT JOIN latest ON source_text = if(d.language = 'hi', r.review, NULL)
