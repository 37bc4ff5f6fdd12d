WITH content AS (
    SELECT * FROM text_tokens ANTI JOIN english_stop_words USING (word)
), endings (plural, singular) AS (
    VALUES ('', ''), ('men', 'man'), ('ies', 'y'), ('ches', 'ch'), ('shes', 'sh'), ('ses', 's'),
        ('xes', 'x'), ('zes', 'z'), ('ves', 'f'), ('s', '')
), candidates AS (
    SELECT word, left(word, length(word) - length(plural)) || singular AS noun
    FROM (SELECT DISTINCT word FROM content) JOIN endings ON ends_with(word, plural)
), shortest AS (
    SELECT word, first(noun ORDER BY length(noun), noun) AS noun
    FROM candidates
    WHERE noun IN (SELECT word FROM word_forms WHERE pos_tag = 'NN')
    GROUP BY word
), lists AS (
    SELECT
        text_id,
        list(word ORDER BY token_no) AS words,
        list(coalesce(base_form, noun, word) ORDER BY token_no) AS lemmas
    FROM content LEFT JOIN word_forms USING (word) LEFT JOIN shortest USING (word)
    GROUP BY text_id
)
SELECT
    text_id,
    coalesce(words, []) AS tokens_no_stopwords,
    coalesce(lemmas, []) AS lemmatized_tokens,
    coalesce(array_to_string(lemmas, ' '), '') AS lemmatized_text
FROM cleaned_texts LEFT JOIN lists USING (text_id)
