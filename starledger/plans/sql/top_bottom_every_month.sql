SELECT review_month, side,
       row_number() OVER (
           PARTITION BY review_month, side ORDER BY sign * round(avg_rating, 9), asin
       )::INTEGER AS place,
       asin, avg_rating, rating_count
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign FROM product_months)
WHERE rating_count >= 3
QUALIFY place <= 5
