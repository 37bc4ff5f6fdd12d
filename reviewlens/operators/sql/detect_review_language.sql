WITH words AS (
    SELECT row_id, unnest(regexp_extract_all(lower(review), '[\pL\pM]+')) AS word FROM reviews
), winners AS (
    SELECT row_id, lang, count(*) AS votes
    FROM words JOIN (SELECT DISTINCT word, lang FROM stop_words) USING (word)
    GROUP BY row_id, lang
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, lang != 'en', lang) = 1
), measured AS (
    SELECT row_id, length(review.regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS size
    FROM reviews
)
SELECT
    row_id,
    if(size >= 3, coalesce(lang, 'en'), 'unknown') AS language,
    if(size >= 3, coalesce(votes, 0), 0)::INT AS hits
FROM measured LEFT JOIN winners USING (row_id)
