WITH singles AS (
    SELECT word, count(*) AS uses FROM review_lemmas GROUP BY word
), pairs AS (
    SELECT word AS first_word, next_word AS second_word, count(*) AS pair_count
    FROM review_lemmas
    WHERE next_word IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT
        pairs.*, a.uses AS first_count, b.uses AS second_count,
        (pair_count - 3) * ((SELECT count(*) FROM singles) + (SELECT count(*) FROM pairs))
            / (a.uses * b.uses) AS score
    FROM pairs JOIN singles AS a ON a.word = first_word JOIN singles AS b ON b.word = second_word
)
SELECT * FROM scored WHERE score > 10
