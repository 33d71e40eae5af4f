-- uses: feed_days, calendar_days, week_prices
WITH described AS (
    SELECT id,
        arg_max(item_id, (posted_at, item_id)) AS item_id,
        arg_max(dept_id, (posted_at, dept_id)) AS dept_id,
        arg_max(cat_id, (posted_at, cat_id)) AS cat_id,
        arg_max(store_id, (posted_at, store_id)) AS store_id,
        arg_max(state_id, (posted_at, state_id)) AS state_id
    FROM sales_feed
    GROUP BY id
),
dates AS (
    SELECT * FROM calendar_days QUALIFY row_number() OVER (PARTITION BY date ORDER BY length(d), d) = 1
)
SELECT id, item_id, dept_id, cat_id, store_id, state_id, date, sales,
    coalesce(
        last_value(own_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date),
        last_value(own_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date DESC),
        0
    ) AS sell_price,
    wday, month, year, event_name_1, event_type_1, event_name_2, event_type_2, snap_CA, snap_TX, snap_WI
FROM feed_days
JOIN described USING (id)
JOIN dates USING (date)
LEFT JOIN week_prices USING (store_id, item_id, wm_yr_wk)
