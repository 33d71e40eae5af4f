-- uses: unpivot_sales, calendar_days
WITH cells AS (
    SELECT id, date, sum(sales)::INT AS sales
    FROM (SELECT DISTINCT * FROM unpivot_sales) JOIN calendar_days USING (d)
    GROUP BY ALL
)
SELECT id, date, sales,
    lag(sales::DOUBLE, 1) OVER series AS lag_1,
    lag(sales::DOUBLE, 7) OVER series AS lag_7,
    lag(sales::DOUBLE, 14) OVER series AS lag_14,
    lag(sales::DOUBLE, 21) OVER series AS lag_21,
    lag(sales::DOUBLE, 28) OVER series AS lag_28,
    if(count(sales) OVER week = 7, avg(sales) OVER week, NULL) AS roll_mean_7,
    if(count(sales) OVER four_weeks = 28, avg(sales) OVER four_weeks, NULL) AS roll_mean_28,
    if(count(sales) OVER week = 7, stddev_samp(sales) OVER week, NULL) AS roll_std_7,
    if(count(sales) OVER four_weeks = 28, stddev_samp(sales) OVER four_weeks, NULL) AS roll_std_28
FROM cells
WINDOW series AS (PARTITION BY id ORDER BY date),
    week AS (PARTITION BY id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    four_weeks AS (PARTITION BY id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
