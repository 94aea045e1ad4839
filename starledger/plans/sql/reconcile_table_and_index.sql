SELECT id,
       CASE WHEN i.id IS NULL THEN 'only_table'
            WHEN t.id IS NULL THEN 'only_index'
            ELSE 'different' END AS finding,
       CASE WHEN finding = 'different' THEN concat_ws(
           ',',
           CASE WHEN t.asin IS DISTINCT FROM i.asin THEN 'asin' END,
           CASE WHEN t.reviewer_id IS DISTINCT FROM i.reviewer_id THEN 'reviewer_id' END,
           CASE WHEN t.review_date_time IS DISTINCT FROM i.review_date_time
                THEN 'review_date_time' END,
           CASE WHEN t.overall IS DISTINCT FROM i.overall THEN 'overall' END,
           CASE WHEN t.price IS DISTINCT FROM i.price THEN 'price' END,
           CASE WHEN t.description IS DISTINCT FROM i.description THEN 'description' END,
           CASE WHEN t.im_url IS DISTINCT FROM i.im_url THEN 'im_url' END,
           CASE WHEN t.title IS DISTINCT FROM i.title THEN 'title' END
       ) END AS differing_fields,
       t.overall AS table_overall, i.overall AS index_overall
FROM stored_rows t FULL JOIN indexed_documents i USING (id)
WHERE differing_fields IS DISTINCT FROM ''
