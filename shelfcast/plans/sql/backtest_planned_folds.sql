-- uses: daily_sales
WITH counted AS (
    SELECT plan_id, id, train_end, test_start, test_end,
        arg_max(sales, date) FILTER (date <= train_end) AS predicted,
        CASE
            WHEN id IS NULL OR train_end IS NULL OR test_start IS NULL OR test_end IS NULL THEN 'incomplete'
            WHEN count(date) = 0 THEN 'unknown_series'
            WHEN test_end < test_start THEN 'reversed'
            WHEN test_start <= train_end THEN 'overlap'
            WHEN predicted IS NULL THEN 'no_training'
            WHEN count(*) FILTER (date BETWEEN test_start AND test_end) < 28 THEN 'short_window'
            ELSE 'ok'
        END AS status
    FROM fold_plans LEFT JOIN daily_sales USING (id)
    GROUP BY plan_id, id, train_end, test_start, test_end
),
tested AS (
    SELECT plan_id, date, sales, sales - predicted AS error
    FROM counted JOIN daily_sales USING (id)
    WHERE status = 'ok' AND date <= test_end
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY date DESC) <= 28
)
SELECT plan_id, id, status, min(date) AS scored_from, max(date) AS scored_to,
    if(status = 'ok', coalesce(avg(abs(error / nullif(sales, 0))), 'inf'), NULL) AS mape,
    sqrt(avg(error ** 2)) AS rmse
FROM counted LEFT JOIN tested USING (plan_id)
GROUP BY plan_id, id, status
