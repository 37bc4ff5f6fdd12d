SELECT row_id, compound, sentiment FROM segmented_rows JOIN scored_texts USING (text_id)
