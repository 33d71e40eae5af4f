-- uses: daily_sales, walk_forward_folds
WITH rules AS (
    SELECT id, date, sales,
        lag(sales, 1) OVER series AS lag_1,
        lag(sales, 7) OVER series AS lag_7,
        avg(sales) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
        avg(sales) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28
    FROM daily_sales
    WINDOW series AS (PARTITION BY id ORDER BY date)
),
predictions AS (
    SELECT id, fold, test.sales, unnest([1, 2, 3, 4, 5]) AS priority,
        unnest([known.sales, lag_1, lag_7, roll_mean_7, roll_mean_28]) AS predicted
    FROM walk_forward_folds JOIN rules AS test USING (id) JOIN daily_sales AS known USING (id)
    WHERE known.date = train_end AND test.date BETWEEN test_start AND test_end
),
scores AS (
    SELECT id, priority,
        coalesce(avg(abs((sales - predicted) / nullif(sales, 0))), 'inf') AS mape,
        sqrt(avg((sales - predicted) ** 2)) AS rmse
    FROM predictions
    GROUP BY id, priority, fold
),
means AS (
    SELECT id, priority,
        coalesce(avg(mape), 'inf') AS cv_mape,
        coalesce(avg(rmse), 'inf') AS cv_rmse,
        count(rmse) AS folds_used,
        cv_mape <= min(cv_mape) OVER (PARTITION BY id) + 1e-9 AS is_lowest
    FROM (SELECT id, unnest([1, 2, 3, 4, 5]) AS priority FROM (SELECT DISTINCT id FROM daily_sales))
    LEFT JOIN scores USING (id, priority)
    GROUP BY id, priority
)
SELECT id, ['naive', 'lag_1', 'lag_7', 'roll_mean_7', 'roll_mean_28'][priority] AS model,
    cv_mape, cv_rmse, folds_used,
    priority = min(priority) FILTER (is_lowest) OVER (PARTITION BY id) AS is_best
FROM means
