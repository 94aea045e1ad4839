SELECT m.*, coalesce(p.rating_count, 0) AS previous_count, p.avg_rating AS previous_avg,
       m.avg_rating - p.avg_rating AS avg_change
FROM product_months m
LEFT JOIN product_months p ON p.asin = m.asin AND p.review_month = m.review_month - INTERVAL 1 MONTH
