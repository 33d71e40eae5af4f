-- uses: daily_sales, walk_forward_folds
WITH memberships AS (
    SELECT id, date, sales,
        unnest(['item_id', 'dept_id', 'cat_id', 'store_id', 'state_id', 'total']) AS level,
        coalesce(unnest([item_id, dept_id, cat_id, store_id, state_id, 'all']), 'unknown') AS node
    FROM daily_sales
),
summed AS (
    SELECT level, node, date, sum(sales) AS sales FROM memberships GROUP BY ALL
),
scores AS (
    SELECT level, node,
        coalesce(avg(abs((test.sales - known.sales) / nullif(test.sales, 0))), 'inf') AS mape,
        sqrt(avg((test.sales - known.sales) ** 2)) AS rmse
    FROM (SELECT DISTINCT fold, train_end, test_start, test_end FROM walk_forward_folds)
    JOIN summed AS known ON known.date = train_end
    JOIN summed AS test USING (level, node)
    WHERE test.date BETWEEN test_start AND test_end
    GROUP BY level, node, fold
)
SELECT level, node, n_series, coalesce(avg(mape), 'inf') AS cv_mape, coalesce(avg(rmse), 'inf') AS cv_rmse
FROM (SELECT level, node, count(DISTINCT id) AS n_series FROM memberships GROUP BY ALL)
LEFT JOIN scores USING (level, node)
GROUP BY ALL
