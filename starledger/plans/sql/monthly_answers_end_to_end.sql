WITH means AS (
    SELECT asin, avg(overall) FILTER (month = '2024-01') AS mean,
           avg(overall) FILTER (month = '2023-12') AS mean_before,
           count(*) FILTER (month = '2024-01') AS rating_count
    FROM (SELECT *, strftime(review_date_time, '%Y-%m') AS month FROM ingested_table)
    WHERE overall BETWEEN 1 AND 5
    GROUP BY asin
    HAVING rating_count > 0
), entrants AS (
    SELECT 'top' AS question, -1 AS sign, asin, mean AS score, rating_count FROM means
    UNION ALL
    SELECT 'bottom', 1, asin, mean, rating_count FROM means
    UNION ALL
    SELECT 'riser', -1, asin, mean - mean_before, rating_count FROM means
    WHERE round(mean - mean_before, 9) > 0
)
SELECT question,
       row_number() OVER (
           PARTITION BY question ORDER BY sign * round(score, 9), asin
       )::INTEGER AS place,
       asin, score, rating_count
FROM entrants
QUALIFY place <= 5
