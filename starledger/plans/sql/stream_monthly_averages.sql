WITH latest AS (
    SELECT * FROM good_messages QUALIFY msg_id = max(msg_id) OVER (PARTITION BY reviewer_id, asin)
)
SELECT asin, CAST(date_trunc('month', review_date_time) AS DATE) AS review_month,
       count(*) AS rating_count, avg(overall) AS avg_rating
FROM latest
GROUP BY ALL
