SELECT * FROM parsed_messages WHERE reason IS NULL AND overall BETWEEN 1 AND 5
