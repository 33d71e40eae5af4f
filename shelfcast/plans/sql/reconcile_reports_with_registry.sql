-- uses: report_lines, scan_model_metadata
WITH reported AS (
    SELECT series_id, saved_version AS version, run_id,
        [naive_cv_mape, xgb_cv_mape, naive_cv_rmse, xgb_cv_rmse] AS claimed
    FROM report_lines
    WHERE saved_version IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY series_id, saved_version)
),
saved AS (
    SELECT series_id, version, [naive_cv_mape, xgb_cv_mape, naive_cv_rmse, xgb_cv_rmse] AS stored
    FROM scan_model_metadata
    WHERE readable
)
SELECT series_id, version, run_id,
    CASE
        WHEN stored IS NULL THEN 'report_only'
        WHEN claimed IS NULL THEN 'registry_only'
        WHEN list_bool_and([
            coalesce(claimed[k] = stored[k] OR abs(claimed[k] - stored[k]) <= 1e-9, false) FOR k IN [1, 2, 3, 4]
        ]) THEN 'match'
        ELSE 'scores_differ'
    END AS status
FROM reported FULL JOIN saved USING (series_id, version)
