-- uses: priced_days, rank_series_by_volume
SELECT id, date, sales_rank::INT AS sales_rank, state_id, wday, month, year,
    event_name_1, event_type_1, event_name_2, event_type_2, snap_CA, snap_TX, snap_WI, sales, sell_price
FROM priced_days JOIN rank_series_by_volume USING (id)
WHERE selected
