SELECT date_trunc('minute', arrived) AS batch_start, topic, partition_id,
       min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(*) AS message_count,
       strftime(max(arrived), '%-d/%-m/%Y %-H:%-M:%-S') AS log_stamp
FROM parsed_messages
GROUP BY ALL
