SELECT review_month,
       CASE WHEN price IS NULL OR NOT isfinite(price) OR price < 0 THEN 'unknown'
            WHEN price < 10 THEN 'under_10'
            WHEN price < 25 THEN '10_to_25'
            WHEN price < 50 THEN '25_to_50'
            ELSE '50_up' END AS price_band,
       count(*) AS rating_count, count(DISTINCT asin) AS product_count, avg(overall) AS avg_rating
FROM current_ratings LEFT JOIN last_records USING (asin)
GROUP BY ALL
