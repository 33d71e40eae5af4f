-- uses: upload_lines
WITH named AS (
    SELECT file_id, uploaded_at, line_no, map(header, cells) AS cell
    FROM upload_lines
    WHERE kind = 'calendar' AND len(cells) = len(header) AND list_has_all(header, [
        'd', 'date', 'wm_yr_wk', 'wday', 'month', 'year', 'event_name_1', 'event_type_1',
        'event_name_2', 'event_type_2', 'snap_CA', 'snap_TX', 'snap_WI'
    ])
)
SELECT cell['d'] AS d,
    try_cast(cell['date'] AS DATE) AS date,
    try_cast(cell['wm_yr_wk'] AS BIGINT) AS wm_yr_wk,
    try_cast(cell['wday'] AS INT) AS wday,
    try_cast(cell['month'] AS INT) AS month,
    try_cast(cell['year'] AS INT) AS year,
    cell['event_name_1'] AS event_name_1,
    cell['event_type_1'] AS event_type_1,
    cell['event_name_2'] AS event_name_2,
    cell['event_type_2'] AS event_type_2,
    try_cast(cell['snap_CA'] AS INT) AS snap_CA,
    try_cast(cell['snap_TX'] AS INT) AS snap_TX,
    try_cast(cell['snap_WI'] AS INT) AS snap_WI,
    file_id
FROM named
WHERE d IS NOT NULL
    AND date >= DATE '0001-01-01' AND regexp_full_match(cell['date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND list_bool_and([
        regexp_full_match(coalesce(cell[name], ''), '[0-9]{1,9}')
        FOR name IN ['wm_yr_wk', 'wday', 'month', 'year']
    ])
    AND list_bool_and([coalesce(cell[name], '0') IN ('0', '1') FOR name IN ['snap_CA', 'snap_TX', 'snap_WI']])
QUALIFY row_number() OVER (PARTITION BY d ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
