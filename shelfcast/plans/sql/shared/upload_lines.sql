WITH files AS (
    SELECT file_id, kind, uploaded_at,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_uploads
),
numbered AS (
    SELECT file_id, kind, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
split AS (
    SELECT *,
        [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM numbered
)
SELECT file_id, body.kind, body.uploaded_at, body.line_no, head.texts AS header,
    [if(cell IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, cell) FOR cell IN body.texts] AS cells
FROM split AS body JOIN split AS head USING (file_id)
WHERE head.line_no = 1 AND body.line_no > 1 AND body.line <> ''
