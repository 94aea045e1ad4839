SELECT asin, review_month, count(*) AS rating_count, avg(overall) AS avg_rating
FROM current_ratings
GROUP BY ALL
