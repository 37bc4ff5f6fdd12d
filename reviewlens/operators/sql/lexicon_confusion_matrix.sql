WITH pairs AS (
    SELECT
        row_id,
        ['negative', 'neutral', 'positive'][sentiment_label + 1] AS actual,
        sentiment AS predicted
    FROM scored_reviews
    WHERE sentiment_label IS NOT NULL
), classes AS (
    SELECT list_distinct(list(actual) || list(predicted)) AS present FROM pairs
), cells AS (
    SELECT actual, unnest(present) AS predicted
    FROM (SELECT unnest(present) AS actual, present FROM classes)
)
SELECT actual, predicted, count(row_id) AS reviews
FROM cells LEFT JOIN pairs USING (actual, predicted)
GROUP BY actual, predicted
