SELECT
    sum(raw_rows)::BIGINT AS raw_rows,
    sum(missing_rows)::BIGINT AS missing_rows,
    sum(duplicate_rows)::BIGINT AS duplicate_rows,
    sum(kept_rows)::BIGINT AS kept_rows,
    sum(valid_ratings)::BIGINT AS valid_ratings,
    sum(avg_rating * valid_ratings) / sum(valid_ratings) AS avg_rating,
    sum(valid_dates)::BIGINT AS valid_dates,
    min(first_date) AS first_date,
    max(last_date) AS last_date,
    strftime(min(first_date), '%d %b %Y') || ' to ' || strftime(max(last_date), '%d %b %Y') AS date_range
FROM preprocess_statistics
