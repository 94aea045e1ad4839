SELECT id, s.stage_no,
       CASE WHEN t.id IS NULL THEN 'insert'
            WHEN (s.review_date_time, s.overall, s.price, s.description, s.im_url, s.title)
                 IS NOT DISTINCT FROM
                 (t.review_date_time, t.overall, t.price, t.description, t.im_url, t.title)
            THEN 'unchanged'
            ELSE 'update' END AS outcome,
       coalesce(s.review_date_time < t.review_date_time, false) AS moves_back
FROM staged_rows s LEFT JOIN stored_rows t USING (id)
WHERE s.review_date_time IS NOT NULL
QUALIFY s.stage_no = max(s.stage_no) OVER (PARTITION BY id)
