SELECT reviewer_id, count(*) AS rating_count, avg(overall) AS avg_rating,
       count(DISTINCT review_month) AS active_months, max(review_date_time) AS last_rated,
       avg(others) AS peer_avg
FROM (
    SELECT *, avg(overall) OVER (
               PARTITION BY asin ORDER BY reviewer_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS others
    FROM current_ratings
)
GROUP BY reviewer_id
