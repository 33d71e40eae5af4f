-- uses: backtest_one_day_baselines
SELECT id, cv_mape, cv_rmse, folds_used FROM backtest_one_day_baselines WHERE model = 'naive'
