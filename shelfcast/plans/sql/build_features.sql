-- uses: priced_days
SELECT id, date, sales, wday, month, year,
    (isodow(date) - 1)::INT AS dow,
    weekofyear(date)::INT AS weekofyear,
    (event_name_1 IS NOT NULL)::INT AS has_event_1,
    (event_name_2 IS NOT NULL)::INT AS has_event_2,
    greatest(has_event_1, has_event_2) AS has_event,
    snap,
    sell_price,
    coalesce(sell_price / nullif(lag(sell_price) OVER series, 0) - 1, 0) AS price_change_1,
    avg(sell_price) OVER (series ROWS 6 PRECEDING) AS price_rolling_mean_7,
    avg(sell_price) OVER (series ROWS 27 PRECEDING) AS price_rolling_mean_28,
    lag(sales::DOUBLE, 1) OVER series AS lag_1,
    lag(sales::DOUBLE, 7) OVER series AS lag_7,
    lag(sales::DOUBLE, 14) OVER series AS lag_14,
    lag(sales::DOUBLE, 28) OVER series AS lag_28,
    avg(sales) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
    avg(sales) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28,
    stddev_samp(sales) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_std_7,
    stddev_samp(sales) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_std_28
FROM priced_days
WINDOW series AS (PARTITION BY id ORDER BY date)
QUALIFY row_number() OVER series > 28
