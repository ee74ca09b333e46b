-- Distinct (path, id) pairs of the uploaded id lists.
WITH tokens AS (
    SELECT path, unnest(regexp_split_to_array(content, '[ \t\r\n]+')) AS tok
    FROM import_file WHERE kind = 'id_list'
)
SELECT DISTINCT path, CAST(tok AS BIGINT) AS id FROM tokens WHERE tok <> ''
