-- uses: unpivot_sales
WITH cells AS (
    SELECT 'sales_wide' AS table_name, d AS column_name, sales::DOUBLE AS value FROM unpivot_sales
    UNION ALL
    SELECT 'day_calendar', name, value FROM day_calendar
    UNPIVOT INCLUDE NULLS (value FOR name IN (wm_yr_wk, wday, month, year, snap_CA, snap_TX, snap_WI))
    UNION ALL
    SELECT 'weekly_prices', 'wm_yr_wk', wm_yr_wk FROM weekly_prices
    UNION ALL
    SELECT 'weekly_prices', 'sell_price', if(isnan(sell_price), NULL, sell_price) FROM weekly_prices
)
SELECT table_name, column_name,
    count(*) - count(value) AS n_missing,
    min(value) AS min_value,
    max(value) AS max_value,
    CASE
        WHEN column_name = 'sell_price'
            THEN if(max(abs(value - value::FLOAT::DOUBLE)) > 0.0005, 'double', 'float')
        WHEN min_value < -2147483648 OR max_value > 2147483647 THEN 'bigint'
        WHEN min_value < -32768 OR max_value > 32767 THEN 'int'
        WHEN min_value < -128 OR max_value > 127 THEN 'smallint'
        ELSE 'tinyint'
    END AS narrow_type
FROM cells
GROUP BY table_name, column_name
