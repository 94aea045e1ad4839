SELECT s.id, asin, s.reviewer_id, s.review_date_time, s.overall,
       p.price, p.description, p.im_url, p.title,
       (s.price, s.description, s.im_url, s.title)
           IS DISTINCT FROM (p.price, p.description, p.im_url, p.title) AS refreshed
FROM stored_rows s JOIN last_records p USING (asin)
UNION ALL
SELECT *, false FROM stored_rows ANTI JOIN last_records USING (asin)
