SELECT modified_at,
    split_part(path, '/', 3)[4:] AS series_key,
    split_part(path, '/', 4)[2:] AS version,
    path[:-15] AS model_dir,
    CASE WHEN json_valid(content) THEN if(json_type(content) = 'OBJECT', content::JSON, NULL) END AS document
FROM registry_files
WHERE regexp_full_match(path, 'models/daily/id=[^/]*/v[^/]*/metadata\.json')
