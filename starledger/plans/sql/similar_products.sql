WITH sized AS (
    SELECT reviewer_id, asin, count(*) OVER (PARTITION BY asin) AS size FROM current_ratings
), partners AS (
    SELECT a.asin, b.asin AS similar_asin, count(*) AS shared_reviewers,
           count(*) / sqrt(any_value(a.size * b.size)) AS similarity
    FROM sized a JOIN sized b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT asin,
       row_number() OVER (
           PARTITION BY asin ORDER BY round(similarity, 9) DESC, similar_asin
       )::INTEGER AS place,
       similar_asin, shared_reviewers, similarity
FROM partners
QUALIFY place <= 10
