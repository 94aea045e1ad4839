WITH marked AS (
    SELECT date_trunc('minute', arrived) AS batch_start, review_date_time,
           max(review_date_time) OVER (
               ORDER BY date_trunc('minute', arrived)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
           ) - INTERVAL 300 SECOND AS cutoff
    FROM good_messages
)
SELECT batch_start, count(*) AS message_count, cutoff,
       count(*) FILTER (review_date_time < cutoff) AS late_count
FROM marked
GROUP BY ALL
