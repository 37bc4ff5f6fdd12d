WITH described (tag, description) AS (
    VALUES ('NN', 'Noun (singular)'), ('NNS', 'Noun (plural)'), ('NNP', 'Proper noun (singular)'),
        ('NNPS', 'Proper noun (plural)'), ('JJ', 'Adjective'), ('JJR', 'Adjective (comparative)'),
        ('JJS', 'Adjective (superlative)'), ('VB', 'Verb (base form)'), ('VBD', 'Verb (past tense)'),
        ('VBG', 'Verb (gerund)'), ('VBN', 'Verb (past participle)'), ('VBP', 'Verb (present)'),
        ('VBZ', 'Verb (3rd person singular)'), ('RB', 'Adverb'), ('RBR', 'Adverb (comparative)'),
        ('RBS', 'Adverb (superlative)')
)
SELECT
    product_code,
    row_number() OVER (
        PARTITION BY product_code ORDER BY count(*) DESC, min([row_id, token_no])
    )::INT AS rank_no,
    tag,
    coalesce(min(description), 'Other') AS description,
    count(*) AS occurrences,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY product_code) AS pct
FROM tagged_tokens LEFT JOIN described USING (tag)
GROUP BY product_code, tag
QUALIFY rank_no <= 15
