-- uses: report_lines
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY xgb_cv_mape NULLS LAST, series_id))::INT AS position,
    series_id, best_model, naive_cv_mape, xgb_cv_mape, naive_cv_rmse, xgb_cv_rmse, saved_version
FROM report_lines
QUALIFY position <= 10
