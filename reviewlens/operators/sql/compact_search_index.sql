-- However it has grown and been compacted, the index equals one built of all reviews at once.
SELECT row_id, term, product_code, idf, weight FROM build_search_index
