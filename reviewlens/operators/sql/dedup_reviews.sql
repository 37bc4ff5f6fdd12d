SELECT row_id, product_code, reviewer, rating, review, copies FROM merge_new_reviews
