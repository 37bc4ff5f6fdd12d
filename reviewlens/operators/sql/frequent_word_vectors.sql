SELECT row_number() OVER (ORDER BY rank_no)::INT AS map_no, word, occurrences, embedding
FROM word_frequencies JOIN word_vectors USING (word)
WHERE rank_no <= 100
QUALIFY map_no <= 50
