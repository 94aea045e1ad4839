-- Each pair's latest rating, ties to more stars.
SELECT *, count(*) OVER (PARTITION BY reviewer_id, asin) AS row_count
FROM usable_ratings
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id, asin ORDER BY review_date_time DESC, overall DESC
) = 1
