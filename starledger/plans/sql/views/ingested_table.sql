SELECT w.id, f.asin, f.reviewer_id, w.review_date_time, w.overall,
       w.price, w.description, w.im_url, w.title
FROM review_writes w
JOIN review_writes f ON f.id = w.id AND f.turn = 1
QUALIFY w.turn = max(w.turn) OVER (PARTITION BY w.id)
