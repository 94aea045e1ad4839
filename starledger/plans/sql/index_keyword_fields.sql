SELECT request_no,
       CASE WHEN length(asin) <= 256 THEN asin END AS asin_raw,
       CASE WHEN length(reviewer_id) <= 256 THEN reviewer_id END AS reviewer_id_raw,
       CASE WHEN length(title) <= 256 THEN title END AS title_raw,
       CASE WHEN length(description) <= 256 THEN description END AS description_raw,
       CASE WHEN length(im_url) <= 256 THEN im_url END AS im_url_raw
FROM review_documents
