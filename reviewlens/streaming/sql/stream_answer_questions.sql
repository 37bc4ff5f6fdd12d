SELECT question_id, answer_no, asked_at, row_id, score, sentiment, excerpt
FROM answer_questions JOIN normalized_questions USING (question_id)
