WITH fields AS (
    SELECT item, unnest(list_distinct(json_keys(item))) AS field_name FROM update_objects
), typed AS (
    SELECT field_name, lower(json_type(item, '$."' || field_name || '"')) AS kind FROM fields
)
SELECT field_name,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string'
            ELSE kind END AS json_type,
       count(*) AS record_count, count(*) / (SELECT count(*) FROM update_objects) AS share
FROM typed
GROUP BY 1, 2
