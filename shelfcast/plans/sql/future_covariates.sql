-- uses: daily_sales, calendar_days, week_prices
WITH next_days AS (
    SELECT arg_min(d, (length(d), d)) AS d, (row_number() OVER (ORDER BY date))::INT AS horizon
    FROM calendar_days
    WHERE date > (SELECT max(date) FROM daily_sales)
    GROUP BY date
    QUALIFY horizon <= 28
),
extended AS (
    SELECT id, store_id, item_id, state_id, d, NULL AS horizon FROM daily_sales
    UNION ALL
    SELECT *, unnest((SELECT list(next_days) FROM next_days), recursive := true)
    FROM (SELECT DISTINCT id, store_id, item_id, state_id FROM sales_wide)
),
priced AS (
    SELECT *,
        coalesce(
            last_value(own_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date),
            last_value(own_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date DESC),
            0
        ) AS sell_price
    FROM extended JOIN calendar_days USING (d) LEFT JOIN week_prices USING (store_id, item_id, wm_yr_wk)
)
SELECT id, date, horizon, wday, month, year,
    (isodow(date) - 1)::INT AS dow,
    weekofyear(date)::INT AS weekofyear,
    (coalesce(event_name_1, event_name_2) IS NOT NULL)::INT AS has_event,
    coalesce(CASE state_id WHEN 'CA' THEN snap_CA WHEN 'TX' THEN snap_TX WHEN 'WI' THEN snap_WI END, 0) AS snap,
    sell_price,
    coalesce(sell_price / nullif(lag(sell_price) OVER series, 0) - 1, 0) AS price_change_1,
    if(count(*) OVER week = 7, avg(sell_price) OVER week, NULL) AS price_rolling_mean_7,
    if(count(*) OVER four_weeks = 28, avg(sell_price) OVER four_weeks, NULL) AS price_rolling_mean_28
FROM priced
WINDOW series AS (PARTITION BY id ORDER BY date),
    week AS (PARTITION BY id ORDER BY date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY id ORDER BY date ROWS 27 PRECEDING)
QUALIFY horizon IS NOT NULL
