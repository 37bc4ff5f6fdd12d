WITH features AS (
    SELECT unnest([
        ('battery', ['battery', 'backup', 'charge', 'charging', 'power', 'drain', 'life']),
        ('camera', ['camera', 'photo', 'picture', 'image', 'quality', 'lens', 'zoom']),
        ('display', ['display', 'screen', 'brightness', 'touch', 'resolution', 'panel']),
        ('performance', ['performance', 'speed', 'fast', 'slow', 'lag', 'smooth', 'processor', 'ram']),
        ('quality', ['quality', 'build', 'design', 'material', 'sturdy', 'premium']),
        ('price', ['price', 'value', 'money', 'worth', 'expensive', 'cheap', 'cost']),
        ('delivery', ['delivery', 'shipping', 'package', 'arrived', 'received', 'packaging']),
        ('service', ['service', 'customer', 'support', 'warranty', 'replacement'])
    ]) AS feature, unnest(range(8)) AS feature_no
), listed AS (
    SELECT
        feature[1] AS label,
        unnest(feature[2]) AS keyword,
        feature_no * 10 + unnest(range(len(feature[2]))) AS place
    FROM features
    UNION ALL
    SELECT entity_type, lower(phrase), 100 + row_number() OVER (ORDER BY phrase) FROM entity_names
), placed AS (
    SELECT *, min(place) OVER (PARTITION BY label) AS first_place FROM listed
), texts AS (
    SELECT DISTINCT 'question' AS source, question_id AS text_id, product_code, question AS content
    FROM questions
    UNION ALL
    SELECT 'review', row_id, product_code, review FROM prepared_reviews
)
SELECT
    source, text_id, label, product_code,
    row_number() OVER (PARTITION BY source, text_id ORDER BY first_place)::INT AS label_no,
    list(keyword ORDER BY place) AS keywords
FROM texts JOIN placed ON keyword != '' AND contains(lower(content), keyword)
GROUP BY source, text_id, label, product_code, first_place
