SELECT m.msg_id, m.asin, m.overall, if(u.update_no IS NULL, p.title, u.title) AS title,
       if(u.update_no IS NULL, p.price, u.price) AS price, u.update_no
FROM parsed_messages m
LEFT JOIN keyed_updates u ON u.asin = m.asin AND u.changed_at <= m.arrived
LEFT JOIN last_records p ON p.asin = m.asin
WHERE NOT m.malformed
QUALIFY row_number() OVER (PARTITION BY m.msg_id ORDER BY u.changed_at DESC, u.update_no DESC) = 1
