-- uses: upload_lines
WITH judged AS (
    SELECT file_id, line_no,
        cells[list_position(header, 'store_id')] AS store,
        cells[list_position(header, 'item_id')] AS item,
        cells[list_position(header, 'wm_yr_wk')] AS week,
        cells[list_position(header, 'sell_price')] AS price,
        CASE
            WHEN len(cells) <> len(header) THEN 'bad_shape'
            WHEN store IS NULL OR item IS NULL OR week IS NULL THEN 'no_key'
            WHEN NOT regexp_full_match(week, '[0-9]{1,18}') THEN 'bad_number'
            WHEN NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM upload_lines
    WHERE kind = 'prices' AND list_has_all(header, ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'])
)
SELECT file_id, line_no, status,
    if(status = 'ok', store, NULL) AS store_id,
    if(status = 'ok', item, NULL) AS item_id,
    if(status = 'ok', week, NULL)::BIGINT AS wm_yr_wk,
    if(status = 'ok', price, NULL)::DOUBLE AS sell_price
FROM judged
