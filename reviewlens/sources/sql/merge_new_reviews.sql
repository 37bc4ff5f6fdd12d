SELECT
    row_id, product_code, reviewer, rating, review,
    count(*) OVER same_text AS copies,
    min(scraped_at) OVER same_text AS first_scraped_at,
    max(scraped_at) OVER same_text AS last_scraped_at
FROM rows_with_text
WINDOW same_text AS (PARTITION BY product_code, review)
QUALIFY row_id = min(row_id) OVER same_text
