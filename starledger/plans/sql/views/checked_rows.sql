-- Stored rows, which have no batch, and staged rows, each with its first column that does not fit.
SELECT *,
       CASE WHEN length(id) > 200 THEN 'id'
            WHEN length(asin) > 100 THEN 'asin'
            WHEN length(reviewer_id) > 200 THEN 'reviewer_id'
            WHEN review_date_time IS NULL THEN 'review_date_time'
            WHEN NOT isfinite(overall) THEN 'overall'
            WHEN NOT isfinite(price) THEN 'price'
            WHEN strlen(description) > 65535 THEN 'description'
            WHEN length(im_url) > 2000 THEN 'im_url'
            WHEN length(title) > 1000 THEN 'title'
       END AS violation
FROM (SELECT * FROM stored_rows UNION ALL BY NAME SELECT * FROM staged_rows)
