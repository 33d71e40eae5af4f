-- uses: merge_feed_into_history
WITH numbered AS (
    SELECT id, date, sales,
        (row_number() OVER (PARTITION BY id ORDER BY date DESC) - 1) // 28 AS block,
        lag(date) OVER series - nth_value(date, 29) OVER series AS trained_days,
        lag(sales) OVER series AS sales_before
    FROM merge_feed_into_history
    WINDOW series AS (PARTITION BY id ORDER BY date)
),
errors AS (
    SELECT *, sales - first_value(sales_before) OVER in_block AS error
    FROM numbered
    WHERE block < 3
    WINDOW in_block AS (PARTITION BY id, block ORDER BY date)
    QUALIFY first_value(trained_days) OVER in_block >= 180
),
scores AS (
    SELECT id, min(date) AS test_start, max(date) AS test_end,
        coalesce(avg(abs(error / nullif(sales, 0))), 'inf') AS mape, sqrt(avg(error ** 2)) AS rmse
    FROM errors
    GROUP BY id, block
)
SELECT id, n_days, count(rmse) AS folds_used,
    min(test_start) AS first_test_start, max(test_end) AS last_test_end,
    coalesce(avg(mape), 'inf') AS cv_mape, coalesce(avg(rmse), 'inf') AS cv_rmse
FROM (SELECT id, count(*) AS n_days FROM numbered GROUP BY id) LEFT JOIN scores USING (id)
GROUP BY id, n_days
