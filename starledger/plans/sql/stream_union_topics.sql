SELECT asin, count(*) AS message_count, count(DISTINCT topic) AS topic_count,
       max(msg_id) AS last_msg_id, arg_max(overall, msg_id) AS last_overall
FROM parsed_messages
WHERE NOT malformed
GROUP BY asin
