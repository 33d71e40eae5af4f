SELECT DISTINCT * REPLACE (
    if(isnan(naive_cv_mape), NULL, naive_cv_mape) AS naive_cv_mape,
    if(isnan(xgb_cv_mape), NULL, xgb_cv_mape) AS xgb_cv_mape,
    if(isnan(naive_cv_rmse), NULL, naive_cv_rmse) AS naive_cv_rmse,
    if(isnan(xgb_cv_rmse), NULL, xgb_cv_rmse) AS xgb_cv_rmse
)
FROM past_reports
