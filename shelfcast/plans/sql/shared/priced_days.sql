-- uses: daily_sales, calendar_days, week_prices
SELECT *,
    coalesce(
        last_value(own_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date),
        last_value(own_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date DESC),
        0
    ) AS sell_price,
    coalesce(CASE state_id WHEN 'CA' THEN snap_CA WHEN 'TX' THEN snap_TX WHEN 'WI' THEN snap_WI END, 0) AS snap
FROM daily_sales
JOIN calendar_days USING (d, date)
LEFT JOIN week_prices USING (store_id, item_id, wm_yr_wk)
