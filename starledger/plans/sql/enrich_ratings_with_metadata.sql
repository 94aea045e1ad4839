SELECT reviewer_id, asin, overall, title, description, im_url, price, brand
FROM ratings LEFT JOIN last_records USING (asin)
