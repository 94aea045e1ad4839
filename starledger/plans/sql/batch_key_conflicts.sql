SELECT date_trunc('minute', arrived) AS batch_start, reviewer_id || asin AS id,
       count(DISTINCT (reviewer_id, asin, unix_review_time)) AS event_count
FROM parsed_messages
WHERE reason IS NULL
GROUP BY ALL
HAVING event_count > 1
