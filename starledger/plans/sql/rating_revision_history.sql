WITH starts AS (
    SELECT reviewer_id, asin, max(overall) AS stars, review_date_time AS valid_from
    FROM usable_ratings
    GROUP BY reviewer_id, asin, review_date_time
    QUALIFY max(overall) IS DISTINCT FROM
            lag(max(overall)) OVER (PARTITION BY reviewer_id, asin ORDER BY review_date_time)
)
SELECT reviewer_id, asin, (row_number() OVER pair)::INTEGER AS version_no, stars AS overall,
       valid_from, lead(valid_from) OVER pair AS valid_to
FROM starts
WINDOW pair AS (PARTITION BY reviewer_id, asin ORDER BY valid_from)
