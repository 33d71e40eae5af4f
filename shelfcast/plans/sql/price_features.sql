-- uses: priced_days
SELECT id, date, sell_price,
    coalesce(sell_price / nullif(lag(sell_price, 1) OVER series, 0) - 1, 0) AS price_change_1,
    coalesce(sell_price / nullif(lag(sell_price, 7) OVER series, 0) - 1, 0) AS price_change_7,
    if(count(*) OVER week = 7, avg(sell_price) OVER week, NULL) AS price_rolling_mean_7,
    if(count(*) OVER four_weeks = 28, avg(sell_price) OVER four_weeks, NULL) AS price_rolling_mean_28
FROM priced_days
WINDOW series AS (PARTITION BY id ORDER BY date),
    week AS (PARTITION BY id ORDER BY date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY id ORDER BY date ROWS 27 PRECEDING)
