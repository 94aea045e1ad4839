SELECT reviewer_id || asin AS id, reviewer_id, asin, overall,
       CASE WHEN regexp_full_match(unix_review_time, '[0-9]{1,10}')
            THEN make_timestamp(CAST(unix_review_time AS BIGINT) * 1000000)
       END AS review_date_time,
       strftime(review_date_time, '%Y-%m-%d %H:%M:%S') AS review_date_text
FROM ratings
