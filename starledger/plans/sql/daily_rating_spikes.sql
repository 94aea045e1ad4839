WITH busy AS (
    SELECT asin, CAST(review_date_time AS DATE) AS review_day,
           count(*) AS rating_count, avg(overall) AS avg_rating
    FROM current_ratings
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT busy.*, count(r.overall) AS prior_count, avg(r.overall) AS prior_avg
FROM busy
LEFT JOIN current_ratings r
  ON r.asin = busy.asin
 AND CAST(r.review_date_time AS DATE) BETWEEN review_day - 28 AND review_day - 1
GROUP BY ALL
HAVING 28 * rating_count > 5 * prior_count
