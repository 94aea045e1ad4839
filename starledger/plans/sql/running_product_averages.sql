WITH calendar AS (
    SELECT asin, CAST(
               unnest(generate_series(min(review_month), max(review_month), INTERVAL 1 MONTH))
               AS DATE
           ) AS review_month
    FROM current_ratings
    GROUP BY asin
)
SELECT c.asin, c.review_month, count(*) FILTER (r.review_month = c.review_month) AS rating_count,
       count(*) AS running_count, avg(r.overall) AS running_avg
FROM calendar c JOIN current_ratings r ON r.asin = c.asin AND r.review_month <= c.review_month
GROUP BY ALL
