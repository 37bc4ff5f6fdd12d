WITH ranked AS (
    SELECT
        product_code,
        row_number() OVER (
            PARTITION BY product_code ORDER BY count(*) DESC, min([row_id, token_no])
        )::INT AS rank_no,
        feature,
        count(*) AS mentions,
        sum(count(*)) OVER (PARTITION BY product_code)::BIGINT AS product_mentions,
        list(context_before || ' [' || feature || '] ' || context_after ORDER BY row_id, token_no)
            AS contexts
    FROM feature_mentions
    GROUP BY product_code, feature
)
SELECT * REPLACE (if(rank_no <= 3, contexts[:3], []) AS contexts) FROM ranked WHERE rank_no <= 15
