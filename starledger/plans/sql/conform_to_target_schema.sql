SELECT stage_no, id, review_date_time, violation FROM checked_rows WHERE stage_no IS NOT NULL
