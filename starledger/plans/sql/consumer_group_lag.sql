WITH positions AS (
    SELECT consumer_group, topic, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM parsed_messages
)
SELECT consumer_group, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS pending_count,
       min(arrived) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS oldest_pending_at
FROM offered LEFT JOIN positions USING (consumer_group, topic, partition_id)
GROUP BY ALL
