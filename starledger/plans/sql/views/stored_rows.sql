SELECT * REPLACE (make_timestamp(epoch_us(review_date_time)) AS review_date_time)
FROM stored_reviews
