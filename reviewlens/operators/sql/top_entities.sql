WITH counted AS (
    SELECT
        product_code, unnest(['type', 'overall']) AS scope, entity, entity_type,
        count(*) AS mentions, min([row_id, token_no]) AS first_use
    FROM entity_mentions
    GROUP BY product_code, entity, entity_type
)
SELECT
    product_code, scope, entity, entity_type,
    row_number() OVER (rivals ORDER BY mentions DESC, first_use)::INT AS rank_no,
    mentions,
    (sum(mentions) OVER rivals)::BIGINT AS scope_mentions
FROM counted
WINDOW rivals AS (PARTITION BY product_code, scope, if(scope = 'type', entity_type, ''))
QUALIFY rank_no <= if(scope = 'type', 3, 10)
