SELECT row_id, tokens_no_stopwords, lemmatized_tokens, lemmatized_text
FROM segmented_rows JOIN lemmatized_texts USING (text_id)
