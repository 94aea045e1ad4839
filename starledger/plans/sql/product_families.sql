WITH RECURSIVE listed AS (
    SELECT * FROM (SELECT asin AS one, unnest(related.bought_together) AS other FROM last_records)
    WHERE other IN (SELECT asin FROM last_records)
), links AS (
    SELECT one, other FROM listed UNION SELECT other, one FROM listed
), reached (asin, relative) AS (
    SELECT asin, asin FROM last_records
    UNION
    SELECT asin, other FROM reached JOIN links ON one = relative
), rated AS (
    SELECT asin AS relative, count(*) AS n, sum(overall) AS stars
    FROM stored_reviews
    WHERE overall BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT asin, min(relative) AS family_asin, count(*) AS family_size,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS family_ratings, sum(stars) / sum(n) AS family_avg
FROM reached LEFT JOIN rated USING (relative)
GROUP BY asin
