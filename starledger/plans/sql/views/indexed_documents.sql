-- arg_max passes over null values.
SELECT id, arg_max(asin, request_no) AS asin, arg_max(reviewer_id, request_no) AS reviewer_id,
       arg_max(parsed_time, request_no) AS review_date_time,
       arg_max(overall, request_no) AS overall, arg_max(price, request_no) AS price,
       arg_max(description, request_no) AS description, arg_max(im_url, request_no) AS im_url,
       arg_max(title, request_no) AS title, count(*) AS request_count
FROM dated_documents
WHERE id <> '' AND (review_date_time IS NULL OR parsed_time IS NOT NULL)
GROUP BY id
