-- uses: report_lines
WITH runs AS (
    SELECT run_id, count(*) AS n_series, count(*) FILTER (best_model = 'xgb') AS n_xgb_best
    FROM report_lines
    GROUP BY run_id
),
scored AS (
    SELECT *, (naive_cv_mape - xgb_cv_mape) / naive_cv_mape * 100 AS reduction
    FROM report_lines
    WHERE isfinite(naive_cv_mape) AND isfinite(xgb_cv_mape) AND naive_cv_mape > 0
)
SELECT run_id, n_series, n_xgb_best,
    count(reduction) AS n_scored,
    avg(naive_cv_mape) AS mean_naive_mape,
    avg(xgb_cv_mape) AS mean_xgb_mape,
    min(reduction) AS min_reduction,
    median(reduction) AS median_reduction,
    max(reduction) AS max_reduction,
    first(series_id ORDER BY xgb_cv_mape, series_id) AS best_series,
    first(series_id ORDER BY xgb_cv_mape DESC, series_id) AS hardest_series
FROM runs LEFT JOIN scored USING (run_id)
GROUP BY ALL
