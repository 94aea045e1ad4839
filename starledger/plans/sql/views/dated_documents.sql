-- A calendar format matches if writing the instant in it gives the same text again.
SELECT * EXCLUDE (guess),
       CASE WHEN regexp_full_match(review_date_time, '-?[0-9]{1,13}') THEN 'epoch_millis'
            WHEN year(guess) BETWEEN 1 AND 9999 THEN CASE review_date_time
                WHEN strftime(guess, '%Y/%m/%d %H:%M:%S') THEN 'yyyy/MM/dd HH:mm:ss'
                WHEN strftime(guess, '%Y/%m/%d %H:%M:%S.%g') THEN 'yyyy/MM/dd HH:mm:ss.SSS'
                WHEN strftime(guess, '%Y/%m/%d') THEN 'yyyy/MM/dd'
                WHEN strftime(guess, '%Y-%m-%d %H:%M:%S') THEN 'yyyy-MM-dd HH:mm:ss'
                WHEN strftime(guess, '%Y-%m-%d %H:%M:%S.%g') THEN 'yyyy-MM-dd HH:mm:ss.SSS'
                WHEN strftime(guess, '%Y-%m-%d') THEN 'yyyy-MM-dd'
            END
       END AS matched_format,
       CASE WHEN matched_format = 'epoch_millis'
            THEN make_timestamp(CAST(review_date_time AS BIGINT) * 1000)
            WHEN matched_format IS NOT NULL THEN guess
       END AS parsed_time
FROM (SELECT *, try_cast(review_date_time AS TIMESTAMP) AS guess FROM review_documents)
