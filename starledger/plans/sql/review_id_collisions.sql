SELECT reviewer_id, asin,
       translate(
           rtrim(reviewer_id || asin, ' '),
           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
       ) AS folded_id,
       count(*) OVER (PARTITION BY folded_id) AS pair_count,
       count(*) OVER (PARTITION BY reviewer_id || asin) > 1 AS exact_clash
FROM (SELECT DISTINCT reviewer_id, asin FROM ratings WHERE reviewer_id || asin IS NOT NULL)
QUALIFY pair_count > 1
