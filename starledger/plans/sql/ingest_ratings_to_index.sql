-- arg_max passes over null values.
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, msg_id, turn)), turn) FROM review_writes GROUP BY id
