SELECT reviewer_id || asin AS id, asin, reviewer_id, review_date_time, overall,
       price, description, im_url, title, review_month
FROM current_ratings LEFT JOIN last_records USING (asin)
