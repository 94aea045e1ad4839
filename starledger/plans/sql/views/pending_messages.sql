WITH positions AS (
    SELECT topic, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    WHERE consumer_group = 'table-loader'
    GROUP BY ALL
)
SELECT *
FROM parsed_messages LEFT JOIN positions USING (topic, partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
