WITH cues (place, feature, pattern) AS (
    VALUES
        (1, 'battery', 'battery|backup|charge|charging|power|drain|life'),
        (2, 'camera', 'camera|photo|picture|image|quality|lens|zoom'),
        (3, 'display', 'display|screen|brightness|touch|resolution|panel'),
        (4, 'performance', 'performance|speed|fast|slow|lag|smooth|processor|ram'),
        (5, 'quality', 'quality|build|design|material|sturdy|premium'),
        (6, 'price', 'price|value|money|worth|expensive|cheap|cost'),
        (7, 'delivery', 'delivery|shipping|package|arrived|received|packaging'),
        (8, 'service', 'service|customer|support|warranty|replacement')
)
SELECT
    question_id, product_code,
    coalesce(list(feature ORDER BY place) FILTER (feature IS NOT NULL), []) AS features
FROM normalized_questions LEFT JOIN cues ON regexp_matches(q, pattern)
GROUP BY question_id, product_code
