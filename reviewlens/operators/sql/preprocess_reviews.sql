SELECT * EXCLUDE (text_id) FROM prepared_reviews JOIN lemmatized_texts USING (text_id)
