-- uses: pointer_files, scan_model_metadata
WITH followed AS (
    SELECT asked.series_id, pointer.version,
        'models/daily/id=' || pointer.series_key || '/v' || pointer.version AS model_dir,
        pointer.series_key IS NOT NULL AS has_pointer,
        metadata
    FROM (SELECT DISTINCT series_id FROM series_requests WHERE series_id IS NOT NULL) AS asked
    LEFT JOIN pointer_files AS pointer ON pointer.series_key = replace(asked.series_id, '/', '_')
    LEFT JOIN scan_model_metadata AS metadata USING (series_key, version)
)
SELECT series_id,
    CASE
        WHEN NOT has_pointer THEN 'no_pointer'
        WHEN version IS NULL THEN 'bad_pointer'
        WHEN trees IS NULL THEN 'no_model'
        WHEN metadata.readable THEN 'ok'
        ELSE 'bad_metadata'
    END AS status,
    version,
    model_dir,
    if(status = 'ok', len(trees), NULL)::INT AS n_trees,
    if(status = 'ok', metadata.series_id, NULL) AS saved_series_id,
    if(status = 'ok', metadata.best_model, NULL) AS best_model,
    if(status = 'ok', metadata.horizon_days, NULL) AS horizon_days,
    if(status = 'ok', metadata.naive_cv_mape, NULL) AS naive_cv_mape,
    if(status = 'ok', metadata.xgb_cv_mape, NULL) AS xgb_cv_mape
FROM followed LEFT JOIN saved_models USING (model_dir)
