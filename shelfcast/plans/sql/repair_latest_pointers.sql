-- uses: metadata_files, pointer_files
WITH folders AS (
    SELECT DISTINCT split_part(path, '/', 3)[4:] AS series_key
    FROM (SELECT path FROM registry_files UNION ALL SELECT model_dir FROM saved_models)
    WHERE path LIKE 'models/daily/id=%/%'
),
complete AS (
    SELECT series_key, version FROM metadata_files JOIN saved_models USING (model_dir) WHERE document IS NOT NULL
)
SELECT series_key,
    count(complete.version) AS complete_versions,
    pointer.version AS old_version,
    max(complete.version) AS new_version,
    CASE
        WHEN old_version IS NULL AND new_version IS NULL THEN 'none'
        WHEN new_version IS NULL THEN 'remove'
        WHEN old_version IS NULL THEN 'create'
        WHEN old_version = new_version THEN 'keep'
        ELSE 'move'
    END AS action
FROM folders LEFT JOIN complete USING (series_key) LEFT JOIN pointer_files AS pointer USING (series_key)
GROUP BY series_key, pointer.version
