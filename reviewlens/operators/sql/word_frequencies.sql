SELECT
    word,
    count(*) AS occurrences,
    count(DISTINCT row_id) AS reviews,
    row_number() OVER (ORDER BY count(*) DESC, min([row_id, place])) AS rank_no
FROM review_lemmas
GROUP BY word
