-- uses: issued_predictions
WITH common_days AS (
    SELECT * FROM issued_predictions
    WHERE error IS NOT NULL AND model IN ('naive', 'xgb')
    QUALIFY count(*) OVER (PARTITION BY id, train_end, date) = 2
),
last_days AS (
    SELECT * FROM common_days
    QUALIFY row_number() OVER (PARTITION BY id, model, train_end ORDER BY date DESC) <= 28
),
windows AS (
    SELECT id, model, coalesce(avg(abs(error / nullif(sales, 0))), 'inf') AS mape, sqrt(avg(error ** 2)) AS rmse
    FROM last_days
    GROUP BY id, model, train_end
    HAVING count(*) = 28
),
means AS (
    SELECT id,
        coalesce(avg(mape) FILTER (model = 'naive'), 'inf') AS naive_cv_mape,
        coalesce(avg(mape) FILTER (model = 'xgb'), 'inf') AS xgb_cv_mape,
        coalesce(avg(rmse) FILTER (model = 'naive'), 'inf') AS naive_cv_rmse,
        coalesce(avg(rmse) FILTER (model = 'xgb'), 'inf') AS xgb_cv_rmse,
        count(*) FILTER (model = 'naive') AS folds_used_naive,
        count(*) FILTER (model = 'xgb') AS folds_used_xgb
    FROM (SELECT DISTINCT id FROM prediction_log) LEFT JOIN windows USING (id)
    GROUP BY id
)
SELECT id, if(folds_used_xgb = 0, NULL, if(xgb_cv_mape < naive_cv_mape, 'xgb', 'naive')) AS best_model, * EXCLUDE (id)
FROM means
