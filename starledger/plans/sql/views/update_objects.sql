SELECT update_no, make_timestamp(epoch_us(changed_at)) AS changed_at,
       CASE WHEN json_valid(json_line) THEN json(json_line) END AS item
FROM metadata_updates
WHERE json_type(item) = 'OBJECT'
