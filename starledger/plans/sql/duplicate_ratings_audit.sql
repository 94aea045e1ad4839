WITH rating_events AS (
    SELECT review_month, count(*) AS copies, count(DISTINCT overall) AS variants,
           review_date_time < max(review_date_time) OVER (PARTITION BY reviewer_id, asin)
               AS outdated
    FROM usable_ratings
    GROUP BY reviewer_id, asin, review_date_time, review_month
)
SELECT review_month, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies - variants) AS BIGINT) AS exact_repeats,
       CAST(sum(variants - 1) AS BIGINT) AS conflicts,
       count(*) FILTER (outdated) AS superseded, count(*) FILTER (NOT outdated) AS current_count
FROM rating_events
GROUP BY review_month
