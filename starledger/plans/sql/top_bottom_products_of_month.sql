SELECT side,
       row_number() OVER (
           PARTITION BY side ORDER BY sign * round(avg_rating, 9), asin
       )::INTEGER AS place,
       asin, title, avg_rating, rating_count
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign FROM product_months)
LEFT JOIN last_records USING (asin)
WHERE review_month = DATE '2024-01-01'
QUALIFY place <= 5
