WITH marked AS (
    SELECT sentence_id, generate_subscripts(tokens, 1) - 1 AS place, unnest(tokens) AS token
    FROM tagged_sentences
), islands AS (
    -- Every token that does not continue a span starts a new island.
    SELECT *, sum(if(token.iob LIKE 'I-%', 0, 1)) OVER (PARTITION BY sentence_id ORDER BY place) AS island
    FROM marked
)
SELECT
    sentence_id,
    min(place)::INT AS token_no,
    count(*)::INT AS token_count,
    string_agg(coalesce(token.word, ''), ' ' ORDER BY place) AS entity,
    min(token.iob[3:]) FILTER (token.iob LIKE 'B-%') AS entity_type
FROM islands
WHERE token.iob LIKE 'B-%' OR token.iob LIKE 'I-%'
GROUP BY sentence_id, island
