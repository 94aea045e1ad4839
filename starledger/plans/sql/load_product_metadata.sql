SELECT file_id, asin, item ->> 'title' AS title,
       item ->> 'description' AS description, item ->> 'imUrl' AS im_url,
       item ->> 'brand' AS brand, try_cast(item ->> 'price' AS DOUBLE) AS price
FROM product_objects
