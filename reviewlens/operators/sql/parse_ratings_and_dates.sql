WITH folded AS (
    SELECT
        row_id,
        rating.regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim() AS stars,
        review_date.regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim() AS written
    FROM reviews
)
SELECT
    row_id,
    coalesce(
        nullif(regexp_extract(stars, '([0-9]+\.?[0-9]*) ?out of', 1), ''),
        nullif(regexp_extract(stars, '^([0-9]+\.?[0-9]*) ?star', 1), ''),
        nullif(regexp_extract(stars, '^([0-9]+\.?[0-9]*)$', 1), '')
    )::DOUBLE AS rating_score,
    CASE WHEN regexp_matches(written, '[0-9]{4}') AND NOT contains(written, '0000') THEN
        try_strptime(
            written, ['%d %B %Y', '%d %b %Y', '%B %d, %Y', '%b %d, %Y', '%Y-%m-%d', '%d/%m/%Y']
        )::DATE
    END AS date_parsed
FROM folded
