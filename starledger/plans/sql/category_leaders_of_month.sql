WITH listed AS (SELECT DISTINCT asin, unnest(flatten(categories)) AS category FROM last_records)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(avg_rating, 9) DESC, asin
       )::INTEGER AS place,
       asin, avg_rating, rating_count
FROM product_months JOIN listed USING (asin)
WHERE review_month = DATE '2024-01-01' AND category IS NOT NULL
QUALIFY place <= 5
