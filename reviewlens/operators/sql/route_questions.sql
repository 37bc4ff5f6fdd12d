WITH asked AS (
    SELECT *, (SELECT coalesce(list(word), []) FROM english_stop_words) AS stops
    FROM normalized_questions
)
SELECT
    question_id,
    CASE WHEN q IN ('', 'exit', 'quit', 'q') THEN 'none'
        WHEN regexp_matches(q, 'summary|overall') THEN 'summary'
        ELSE 'detail' END AS mode,
    CASE WHEN regexp_matches(q, 'how is|quality|good or bad|worth') THEN 'quality'
        WHEN regexp_matches(q, 'problem|issue|defect|complaint|bad|wrong') THEN 'problem'
        WHEN regexp_matches(q, 'good|best|pros|advantage|like|love') THEN 'positive'
        WHEN regexp_matches(q, 'bad|worst|cons|disadvantage|dislike|hate') THEN 'negative'
        WHEN regexp_matches(q, 'should i buy|recommend|worth buying|good choice') THEN 'recommendation'
        WHEN regexp_matches(q, 'better|compared|versus|vs|difference') THEN 'comparison'
        ELSE 'general' END AS question_type,
    list_filter(
        regexp_extract_all(replace(q, '?', ''), '[a-z0-9]+'),
        lambda word: NOT list_contains(stops, word)
            AND NOT regexp_full_match(word, 'what|how|is|are|does|do|can|will|should|about|the|a|an')
    ) AS query_words
FROM asked
