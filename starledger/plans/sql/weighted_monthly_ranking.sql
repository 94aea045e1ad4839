WITH scored AS (
    SELECT review_month, asin, count(*) AS rating_count,
           (sum(overall) + 10 * any_value(mean)) / (count(*) + 10) AS score
    FROM (SELECT *, avg(overall) OVER (PARTITION BY review_month) AS mean FROM current_ratings)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY review_month ORDER BY round(score, 9) DESC, asin) AS place
FROM scored
