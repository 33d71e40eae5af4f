-- uses: metadata_files, pointer_files
WITH entries AS (
    SELECT path, 1 AS is_file FROM registry_files WHERE regexp_matches(path, '^models/daily/id=[^/]*/v[^/]*/')
    UNION ALL
    SELECT model_dir, 0 FROM saved_models WHERE regexp_full_match(model_dir, 'models/daily/id=[^/]*/v[^/]*')
),
versions AS (
    SELECT split_part(path, '/', 3)[4:] AS series_key, split_part(path, '/', 4)[2:] AS version, sum(is_file) AS files
    FROM entries
    GROUP BY ALL
),
complete AS (
    SELECT series_key, version, row_number() OVER (PARTITION BY document ->> '$.series_id' ORDER BY version DESC) AS age
    FROM metadata_files JOIN saved_models USING (model_dir)
    WHERE document IS NOT NULL
)
SELECT series_key, version,
    CASE
        WHEN pointer_files.version IS NOT NULL THEN 'pointed'
        WHEN age <= 3 THEN 'recent'
        WHEN age > 3 THEN 'superseded'
        WHEN version < max(complete.version) OVER (PARTITION BY series_key) THEN 'broken'
        ELSE 'pending'
    END AS reason,
    reason NOT IN ('superseded', 'broken') AS kept,
    files::BIGINT AS n_files
FROM versions LEFT JOIN pointer_files USING (series_key, version) LEFT JOIN complete USING (series_key, version)
