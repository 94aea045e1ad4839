WITH records AS (
    SELECT asin, arg_max(item, (file_id, piece_no, item_no)) AS item
    FROM product_objects
    GROUP BY asin
), sent AS (
    SELECT reviewer_id || asin AS id, msg_id, asin, overall, item
    FROM parsed_messages LEFT JOIN records USING (asin)
    WHERE review_date_time IS NOT NULL
), fields AS (
    SELECT id, field_name, arg_max(item ->> field_name, msg_id) AS field_value
    FROM (SELECT *, unnest(json_keys(item)) AS field_name FROM sent)
    WHERE field_name NOT IN
        ('asin', 'title', 'description', 'imUrl', 'price', 'categories', 'related', 'salesRank')
    GROUP BY ALL
    HAVING field_value IS NOT NULL
)
SELECT *
FROM (SELECT id, arg_max(asin, msg_id) AS asin, arg_max(overall, msg_id) AS overall,
             arg_max(item ->> 'title', msg_id) AS title
      FROM sent GROUP BY id)
LEFT JOIN fields USING (id)
