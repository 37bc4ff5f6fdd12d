SELECT row_id, product_code, scraped_at, rating_score, cleaned_text, compound, sentiment
FROM rows_with_text
JOIN parse_ratings_and_dates USING (row_id)
JOIN clean_review_text USING (row_id)
JOIN lexicon_sentiment USING (row_id)
