SELECT reviewer_id, asin, overall, review_date_time, row_count FROM current_ratings
