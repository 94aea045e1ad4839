SELECT review_month, if(avg_change > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY review_month, avg_change > 0 ORDER BY round(abs(avg_change), 9) DESC, asin
       )::INTEGER AS place,
       asin, avg_change
FROM month_changes
WHERE round(avg_change, 9) <> 0
QUALIFY place <= 5
