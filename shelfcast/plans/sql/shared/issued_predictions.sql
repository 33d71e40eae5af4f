-- uses: prediction_log, merge_feed_into_history
WITH latest_issue AS (
    SELECT * FROM prediction_log QUALIFY issued_at = max(issued_at) OVER (PARTITION BY id, model, train_end)
)
SELECT id, model, train_end, date, sales, if(isfinite(y_pred), y_pred - sales, NULL) AS error
FROM latest_issue LEFT JOIN merge_feed_into_history USING (id, date)
QUALIFY row_number() OVER (PARTITION BY id, model, train_end, date ORDER BY log_id DESC) = 1
