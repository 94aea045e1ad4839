SELECT asin, count(*) AS row_estimate
FROM ratings
WHERE asin IS NOT NULL
GROUP BY asin
ORDER BY row_estimate DESC, asin
LIMIT 100
