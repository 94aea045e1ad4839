SELECT asin, count(*) AS rating_count, avg(overall) AS avg_rating, median(overall) AS median_rating,
       stddev_pop(overall) AS rating_stddev,
       count(*) FILTER (floor(overall) = 1) AS stars_1,
       count(*) FILTER (floor(overall) = 2) AS stars_2,
       count(*) FILTER (floor(overall) = 3) AS stars_3,
       count(*) FILTER (floor(overall) = 4) AS stars_4,
       count(*) FILTER (floor(overall) = 5) AS stars_5,
       min(review_date_time) AS first_rated, max(review_date_time) AS last_rated
FROM current_ratings
GROUP BY asin
