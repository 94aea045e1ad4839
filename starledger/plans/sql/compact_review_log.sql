SELECT id, asin, reviewer_id, review_date_time, overall, price, description, im_url, title,
       CAST(date_trunc('month', review_date_time) AS DATE) AS review_month
FROM checked_rows
WHERE review_date_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY review_date_time DESC, stage_no DESC NULLS LAST
) = 1
