WITH ticked AS (
    SELECT product_code, round(compound * 10000)::BIGINT AS tick FROM scored_reviews
), bins AS (
    SELECT
        product_code,
        min(tick) - if(min(tick) = max(tick), 5000, 0) AS low,
        max(tick) + if(min(tick) = max(tick), 5000, 0) AS high,
        unnest(range(30))::INT AS bin_no
    FROM ticked
    GROUP BY product_code
)
SELECT
    product_code, bin_no,
    round((low + bin_no * (high - low) / 30) / 10000, 6) AS bin_low,
    round((low + (bin_no + 1) * (high - low) / 30) / 10000, 6) AS bin_high,
    count(*) FILTER (
        (tick - low) * 30 >= bin_no * (high - low)
        AND (bin_no = 29 OR (tick - low) * 30 < (bin_no + 1) * (high - low))
    ) AS reviews
FROM bins JOIN ticked USING (product_code)
GROUP BY product_code, bin_no, low, high
