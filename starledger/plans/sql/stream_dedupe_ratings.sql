SELECT reviewer_id, asin, unix_review_time, arg_min(overall, msg_id) AS overall,
       min(msg_id) AS msg_id
FROM parsed_messages
WHERE NOT malformed
GROUP BY ALL
