-- The stored reviews and then the enriched messages, numbered per id in that order.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_id NULLS FIRST) AS turn
FROM (
    SELECT * FROM stored_rows
    UNION ALL BY NAME
    SELECT msg_id, reviewer_id || asin AS id, asin, reviewer_id, review_date_time, overall,
           price, description, im_url, title
    FROM parsed_messages LEFT JOIN last_records USING (asin)
    WHERE review_date_time IS NOT NULL
)
