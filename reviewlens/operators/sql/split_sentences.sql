SELECT row_id, sentence_no, sentence FROM segmented_rows JOIN text_sentences USING (text_id)
