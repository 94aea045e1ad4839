SELECT row_number() OVER (ORDER BY round(avg_change, 9) DESC, asin)::INTEGER AS place,
       asin, title, previous_avg, avg_rating, avg_change AS rise
FROM month_changes LEFT JOIN last_records USING (asin)
WHERE review_month = DATE '2024-01-01' AND round(avg_change, 9) > 0
QUALIFY place <= 5
