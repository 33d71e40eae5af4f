-- uses: upload_lines
WITH day_cells AS (
    SELECT file_id, line_no,
        cells[list_position(header, 'id')] AS id,
        cells[list_position(header, 'item_id')] AS item_id,
        cells[list_position(header, 'dept_id')] AS dept_id,
        cells[list_position(header, 'cat_id')] AS cat_id,
        cells[list_position(header, 'store_id')] AS store_id,
        cells[list_position(header, 'state_id')] AS state_id,
        unnest(header) AS d,
        unnest(cells) AS cell
    FROM upload_lines
    WHERE kind = 'sales' AND len(cells) = len(header)
        AND list_has_all(header, ['id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id'])
)
SELECT * EXCLUDE (cell), try_cast(cell AS INT) AS sales
FROM day_cells
WHERE id IS NOT NULL AND starts_with(d, 'd_')
QUALIFY bool_and(cell IS NULL OR regexp_full_match(cell, '-?[0-9]{1,9}(\.0)?'))
    OVER (PARTITION BY file_id, line_no)
