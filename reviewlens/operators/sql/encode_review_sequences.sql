WITH labelled AS (
    SELECT row_id, sentiment_label, regexp_extract_all(cleaned_text, '[a-z0-9]+') AS words
    FROM scored_reviews
    WHERE sentiment_label IS NOT NULL
), uses AS (
    SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM labelled
), numbered AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, min([row_id, place])) + 1 AS id
    FROM uses
    GROUP BY word
), encoded AS (
    SELECT row_id, list(if(id < 5000, id, 1)::INT ORDER BY place) AS ids
    FROM uses JOIN numbered USING (word)
    GROUP BY row_id
)
SELECT
    row_id, sentiment_label,
    list_resize(coalesce(ids, []), 100, 0) AS word_ids,
    [(n = sentiment_label)::INT FOR n IN [0, 1, 2]] AS label_one_hot
FROM labelled LEFT JOIN encoded USING (row_id)
