WITH applied AS (
    SELECT * FROM review_writes
    WHERE msg_id IS NULL OR msg_id IN (SELECT msg_id FROM pending_messages)
)
SELECT id, arg_min(asin, turn) OVER by_id AS asin,
       arg_min(reviewer_id, turn) OVER by_id AS reviewerID, review_date_time AS reviewDateTime,
       overall, price, description, im_url AS imUrl, title
FROM applied
WINDOW by_id AS (PARTITION BY id)
QUALIFY turn = max(turn) OVER by_id
