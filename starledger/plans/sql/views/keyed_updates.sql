SELECT update_no, changed_at, item ->> 'asin' AS asin, item ->> 'title' AS title,
       item ->> 'description' AS description, item ->> 'imUrl' AS im_url,
       try_cast(item ->> 'price' AS DOUBLE) AS price
FROM update_objects
WHERE asin IS NOT NULL
