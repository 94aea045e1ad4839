SELECT title, CAST(date_trunc('month', review_date_time) AS DATE) AS review_month,
       count(*) AS rating_count, avg(overall) AS avg_rating, count(DISTINCT asin) AS product_count
FROM stored_rows
WHERE overall BETWEEN 1 AND 5 AND length(title) <= 256
GROUP BY ALL
