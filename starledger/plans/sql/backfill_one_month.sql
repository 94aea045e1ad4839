SELECT asin, CAST(date_trunc('month', review_date_time) AS DATE) AS review_month,
       count(*) AS rating_count, avg(overall) AS avg_rating
FROM stored_rows
WHERE overall BETWEEN 1 AND 5 AND review_month <> DATE '2024-01-01'
GROUP BY ALL
UNION ALL
SELECT * FROM product_months WHERE review_month = DATE '2024-01-01'
