WITH marked AS (
    SELECT l.*, score IS NOT NULL AS pairs_up
    FROM review_lemmas AS l LEFT JOIN phrase_scores ON first_word = word AND second_word = next_word
), chosen AS (
    -- In a run of tokens that each pair up with the next, every other one is joined.
    SELECT
        *,
        (place - coalesce(
            max(place) FILTER (NOT pairs_up) OVER (PARTITION BY row_id ORDER BY place), 0
        )) % 2 = 1 AS joins
    FROM marked
), merged AS (
    SELECT row_id, place, joins, if(joins, word || '_' || next_word, word) AS token
    FROM chosen
    QUALIFY NOT lag(joins, 1, false) OVER (PARTITION BY row_id ORDER BY place)
)
SELECT
    row_id,
    coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS phrase_tokens,
    (count(*) FILTER (joins))::INT AS phrase_count
FROM dedup_reviews LEFT JOIN merged USING (row_id)
GROUP BY row_id
