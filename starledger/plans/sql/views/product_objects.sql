-- The keyed objects of the readable files and lines, with their place in their file.
WITH pieces AS (
    SELECT file_id, layout, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT *, if(layout = 'lines', string_split(body, chr(10)), [body]) AS parts
          FROM metadata_files)
), parsed AS (
    SELECT file_id, piece_no, CASE WHEN json_valid(piece) THEN json(piece) END AS whole,
           CASE WHEN layout = 'lines' THEN [whole]
                WHEN json_type(whole) = 'ARRAY' THEN json_extract(whole, '$[*]') END AS items
    FROM pieces
), objects AS (
    SELECT file_id, piece_no, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM parsed
    WHERE list_bool_and([coalesce(json_type(entry), '') = 'OBJECT' FOR entry IN items])
)
SELECT *, item ->> 'asin' AS asin FROM objects WHERE asin IS NOT NULL
