SELECT *
FROM product_meta
WHERE asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY record_no DESC) = 1
