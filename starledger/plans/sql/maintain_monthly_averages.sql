WITH applied AS (
    SELECT *
    FROM checked_rows
    WHERE review_date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_no ORDER BY stage_no DESC) = 1
), final AS (
    SELECT first_value(asin) OVER (PARTITION BY id ORDER BY batch_no NULLS FIRST) AS asin,
           review_date_time, overall
    FROM applied
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC NULLS LAST) = 1
)
SELECT asin, CAST(date_trunc('month', review_date_time) AS DATE) AS review_month,
       count(*) AS rating_count, avg(overall) AS avg_rating
FROM final
WHERE overall BETWEEN 1 AND 5
GROUP BY ALL
