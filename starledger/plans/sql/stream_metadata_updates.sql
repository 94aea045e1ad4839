SELECT asin, title, description, im_url, price, changed_at
FROM (SELECT * FROM last_records UNION ALL BY NAME SELECT * FROM keyed_updates)
QUALIFY row_number() OVER (
    PARTITION BY asin ORDER BY changed_at DESC NULLS LAST, update_no DESC
) = 1
