-- uses: ingest_price_files, week_prices
WITH updates AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price, file_id
    FROM ingest_price_files JOIN csv_uploads USING (file_id)
    WHERE sell_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY uploaded_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT store_id, item_id, wm_yr_wk,
    coalesce(sell_price, own_price) AS sell_price,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS action,
    file_id
FROM (SELECT *, true AS is_stored FROM week_prices) FULL JOIN updates USING (store_id, item_id, wm_yr_wk)
