WITH uses AS (
    SELECT row_id, generate_subscripts(phrase_tokens, 1) AS place, unnest(phrase_tokens) AS phrase
    FROM merge_phrases
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, min([row_id, place]))::INT AS rank_no,
    phrase,
    count(*) AS occurrences,
    count(DISTINCT row_id) AS reviews
FROM uses
WHERE contains(phrase, '_')
GROUP BY phrase
QUALIFY rank_no <= 10
