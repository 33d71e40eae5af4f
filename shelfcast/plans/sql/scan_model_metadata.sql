-- uses: metadata_files, pointer_files
SELECT series_key, files.version,
    document IS NOT NULL AS readable,
    coalesce(files.version = pointer.version, false) AS is_latest,
    document ->> '$.series_id' AS series_id,
    document ->> '$.best_model' AS best_model,
    (document ->> '$.cv_mape.naive')::DOUBLE AS naive_cv_mape,
    (document ->> '$.cv_mape.xgb')::DOUBLE AS xgb_cv_mape,
    (document ->> '$.cv_rmse.naive')::DOUBLE AS naive_cv_rmse,
    (document ->> '$.cv_rmse.xgb')::DOUBLE AS xgb_cv_rmse,
    (document ->> '$.horizon_days')::INT AS horizon_days,
    json_array_length(document, '$.features')::INT AS n_features,
    (document ->> '$.xgb_params.n_estimators')::INT AS n_estimators,
    (document ->> '$.xgb_params.learning_rate')::DOUBLE AS learning_rate,
    document ->> '$.note' AS note
FROM metadata_files AS files LEFT JOIN pointer_files AS pointer USING (series_key)
