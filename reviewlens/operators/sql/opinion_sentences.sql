WITH counted AS (
    SELECT
        row_id, sentence_no, product_code, sentence, s.tokens,
        len(list_filter(s.tokens, lambda token: list_contains([
            'good', 'great', 'excellent', 'amazing', 'best', 'perfect', 'love', 'awesome',
            'fantastic', 'wonderful', 'impressive', 'outstanding', 'superb', 'brilliant', 'nice',
            'beautiful', 'solid', 'smooth', 'fast', 'quality', 'worth', 'recommend', 'satisfied',
            'happy'
        ], token)))::INT AS positive_hits,
        len(list_filter(s.tokens, lambda token: list_contains([
            'bad', 'poor', 'worst', 'terrible', 'horrible', 'awful', 'disappointing',
            'disappointed', 'waste', 'not', 'issue', 'problem', 'broken', 'defect', 'useless',
            'slow', 'cheap', 'overpriced', 'fail', 'failed', 'never', 'dont', 'cant', 'wont', 'hate'
        ], token)))::INT AS negative_hits
    FROM prepared_reviews JOIN text_sentences AS s USING (text_id)
)
SELECT *, if(positive_hits > negative_hits, 'pro', 'con') AS kind
FROM counted
WHERE positive_hits != negative_hits
