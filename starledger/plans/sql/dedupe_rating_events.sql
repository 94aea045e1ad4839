SELECT reviewer_id, asin, unix_review_time, max(overall) AS overall, count(*) AS copies
FROM ratings
GROUP BY ALL
