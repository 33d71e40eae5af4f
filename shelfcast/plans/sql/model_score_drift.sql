-- uses: metadata_files
WITH versions AS (
    SELECT document ->> '$.series_id' AS series_id, version,
        (document ->> '$.cv_mape.xgb')::DOUBLE AS xgb_cv_mape,
        document ->> '$.best_model' AS best_model,
        (document -> '$.features')::VARCHAR[] AS features
    FROM metadata_files
    WHERE document IS NOT NULL
)
SELECT series_id, version,
    lag(version) OVER series AS previous_version,
    xgb_cv_mape,
    if(isfinite(xgb_cv_mape - lag(xgb_cv_mape) OVER series), xgb_cv_mape - lag(xgb_cv_mape) OVER series, NULL)
        AS mape_change,
    min(xgb_cv_mape) OVER series AS best_so_far,
    best_model <> lag(best_model) OVER series AS winner_changed,
    features <> lag(features) OVER series AS features_changed
FROM versions
WINDOW series AS (PARTITION BY series_id ORDER BY version)
