SELECT row_id, sentence_no, product_code, kind, sentence, positive_hits, negative_hits
FROM opinion_sentences
