-- The rating rows with both keys, one to five stars and a readable time.
SELECT *, CAST(date_trunc('month', review_date_time) AS DATE) AS review_month
FROM (
    SELECT reviewer_id, asin, overall,
           make_timestamp(CAST(unix_review_time AS BIGINT) * 1000000) AS review_date_time
    FROM ratings
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall BETWEEN 1 AND 5
      AND regexp_full_match(unix_review_time, '[0-9]{1,10}')
)
