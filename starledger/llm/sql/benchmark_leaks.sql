-- Every window of every item is looked for at every place of every document.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(starts) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN starts]) AS run
    FROM (SELECT *, generate_series(1, len(words) - width + 1) AS starts
          FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10))
), hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id,
           unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM runs doc JOIN runs item USING (run)
    WHERE item.is_item AND NOT doc.is_item
), per_document AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN per_document USING (id)
WHERE NOT is_item
