WITH seen AS (
    SELECT id, review_date_time FROM stored_rows
    UNION ALL BY NAME
    SELECT reviewer_id || asin AS id, review_date_time, msg_id, overall
    FROM parsed_messages
    WHERE reason IS NULL
)
SELECT id, msg_id AS last_msg_id, overall AS kept_overall, review_date_time AS kept_time,
       max(review_date_time) OVER (PARTITION BY id) AS newest_time
FROM seen
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id) AND kept_time < newest_time
