SELECT row_id, cleaned_text FROM reviews JOIN cleaned_texts ON text = coalesce(review, '')
