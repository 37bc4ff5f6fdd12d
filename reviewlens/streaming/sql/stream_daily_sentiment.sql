SELECT
    product_code,
    make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day,
    count(*) AS reviews,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative,
    avg(compound) AS avg_compound
FROM stream_score_reviews
GROUP BY product_code, scrape_day
