WITH tallies AS (
    SELECT asin, CAST(sum(copies) AS BIGINT) AS record_count, count(*) > 1 AS conflicting
    FROM (
        SELECT asin, title, description, im_url, price, brand, count(*) AS copies
        FROM product_meta
        GROUP BY ALL
    )
    GROUP BY asin
)
SELECT asin, title, description, im_url, price, brand, record_count, conflicting
FROM last_records JOIN tallies USING (asin)
