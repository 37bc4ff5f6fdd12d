SELECT r.*, s.* EXCLUDE (text)
FROM reviews AS r JOIN segmented_texts AS s ON s.text = coalesce(r.review, '')
