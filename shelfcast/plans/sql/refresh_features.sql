-- uses: merge_feed_into_history
SELECT id, date, sales,
    lag(sales::DOUBLE, 1) OVER series AS lag_1,
    lag(sales::DOUBLE, 7) OVER series AS lag_7,
    lag(sales::DOUBLE, 14) OVER series AS lag_14,
    lag(sales::DOUBLE, 28) OVER series AS lag_28,
    avg(sales) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
    avg(sales) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28,
    stddev_samp(sales) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_std_7,
    stddev_samp(sales) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_std_28
FROM merge_feed_into_history
WINDOW series AS (PARTITION BY id ORDER BY date)
QUALIFY row_number() OVER series > 28 AND bool_or(source <> 'wide') OVER (series ROWS 28 PRECEDING)
