WITH long_reviews AS (
    SELECT row_id, sentence_no, s.tokens
    FROM prepared_reviews JOIN text_sentences AS s USING (text_id)
    WHERE sentence_count > 2
), words AS (
    SELECT
        row_id, sentence_no, word,
        if(word IN (SELECT word FROM english_stop_words), 0, count(*) OVER (PARTITION BY row_id, word))
            AS frequency
    FROM (SELECT row_id, sentence_no, unnest(tokens) AS word FROM long_reviews)
    WHERE regexp_full_match(word, '[a-z0-9]+')
)
SELECT row_id, sentence_no, count(word)::INT AS word_count, coalesce(avg(frequency), 0) AS score
FROM long_reviews LEFT JOIN words USING (row_id, sentence_no)
GROUP BY row_id, sentence_no
