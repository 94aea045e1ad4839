WITH spelled AS (
    SELECT asin, bool_or(listed) AS listed, count(*) FILTER (NOT listed) AS row_count,
           translate(
               trim(asin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
           ) AS spelling
    FROM (SELECT asin, false AS listed FROM ratings UNION ALL SELECT asin, true FROM product_meta)
    WHERE asin IS NOT NULL
    GROUP BY asin
), matched AS (
    SELECT *, min(asin) FILTER (listed) OVER (PARTITION BY spelling) AS smallest FROM spelled
)
SELECT asin,
       CASE WHEN NOT listed THEN 'no_record'
            WHEN title IS NULL OR title = '' THEN 'no_title'
            WHEN price IS NULL THEN 'no_price' END AS gap,
       row_count, CASE WHEN NOT listed THEN smallest END AS near_match
FROM matched LEFT JOIN last_records USING (asin)
WHERE row_count > 0 AND gap IS NOT NULL
