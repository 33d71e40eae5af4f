SELECT * FROM forecast_log
