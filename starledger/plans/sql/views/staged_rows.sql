-- The staged reviews with their date read; it is null unless the text is exactly a real one.
SELECT * EXCLUDE (guess) REPLACE (
    CASE WHEN length(review_date_time) = 19
              AND strftime(guess, '%Y-%m-%d %H:%M:%S') = review_date_time
         THEN guess END AS review_date_time
)
FROM (SELECT *, try_strptime(review_date_time, '%Y-%m-%d %H:%M:%S') AS guess FROM staged_reviews)
