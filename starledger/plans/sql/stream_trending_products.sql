SELECT date_trunc('minute', arrived) - to_minutes(back) AS window_start, asin,
       count(*) AS message_count, avg(overall) AS avg_rating
FROM (SELECT *, unnest(range(5)) AS back FROM good_messages)
GROUP BY ALL
HAVING count(*) >= 10
