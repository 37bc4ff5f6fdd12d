WITH hits AS (
    SELECT * FROM search_hits AS h WHERE h.mode = 'summary'
), uses AS (
    SELECT question_id, rank_no, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word
    FROM hits
), counted AS (
    SELECT question_id, word, count(*) AS times, min([rank_no, place]) AS first_use
    FROM uses ANTI JOIN english_stop_words USING (word)
    WHERE regexp_full_match(word, '[a-z0-9]{4,}')
    GROUP BY question_id, word
), frequent AS (
    SELECT question_id, list(word ORDER BY times DESC, first_use)[:7] AS words
    FROM counted
    GROUP BY question_id
)
SELECT
    question_id, features,
    count(*)::INT AS reviews,
    avg(rating_score) AS avg_rating,
    (count(*) FILTER (sentiment = 'positive'))::INT AS positive,
    (count(*) FILTER (sentiment = 'neutral'))::INT AS neutral,
    (count(*) FILTER (sentiment = 'negative'))::INT AS negative,
    ['negative', 'mixed', 'positive'][sign(positive - negative) + 2] AS feedback,
    coalesce(words, []) AS key_words,
    list(left(coalesce(relevant[1], ''), 100) || '...' ORDER BY rank_no)[:3] AS quotes
FROM hits JOIN question_features USING (question_id) LEFT JOIN frequent USING (question_id)
GROUP BY question_id, features, words
