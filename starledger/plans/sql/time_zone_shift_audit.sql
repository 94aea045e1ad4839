WITH dated AS (
    SELECT *, review_date_time AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS wall_clock
    FROM current_ratings
)
SELECT review_month, count(*) AS rating_count,
       count(*) FILTER (CAST(wall_clock AS DATE) <> CAST(review_date_time AS DATE))
           AS other_day_count,
       count(*) FILTER (date_trunc('month', wall_clock) <> review_month) AS other_month_count
FROM dated
GROUP BY review_month
