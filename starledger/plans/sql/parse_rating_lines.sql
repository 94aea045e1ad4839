SELECT msg_id, reviewer_id, asin, overall, unix_review_time, malformed FROM parsed_messages
