SELECT msg_id, topic, partition_id, msg_offset, raw_line, reason
FROM parsed_messages
WHERE reason IS NOT NULL
