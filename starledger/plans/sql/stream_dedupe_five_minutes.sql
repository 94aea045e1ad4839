SELECT msg_id, arrived AS arrived_at, reviewer_id, asin, overall, unix_review_time
FROM parsed_messages
WHERE NOT malformed
WINDOW resends AS (PARTITION BY reviewer_id, asin, unix_review_time ORDER BY arrived, msg_id)
QUALIFY coalesce(arrived > lag(arrived) OVER resends + INTERVAL 300 SECOND, true)
