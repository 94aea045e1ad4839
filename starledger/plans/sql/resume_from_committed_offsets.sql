SELECT topic, partition_id, msg_offset, reviewer_id, asin, overall, unix_review_time
FROM pending_messages
