SELECT date_trunc('minute', arrived) AS batch_start, count(*) AS message_count,
       count(*) FILTER (malformed) AS malformed_count,
       count(*) FILTER (reason = 'bad_time') AS bad_time_count,
       count(*) FILTER (NOT malformed)
           - count(DISTINCT (reviewer_id, asin, unix_review_time)) FILTER (NOT malformed)
           AS duplicate_count,
       count(*) FILTER (NOT malformed AND record_no IS NULL) AS unmatched_count
FROM parsed_messages LEFT JOIN last_records USING (asin)
GROUP BY ALL
