SELECT split_part(path, '/', 3)[4:] AS series_key,
    CASE WHEN json_valid(content) THEN
        if(json_type(content, '$.version') = 'VARCHAR', content ->> '$.version', NULL)
    END AS version
FROM registry_files
WHERE regexp_full_match(path, 'models/daily/id=[^/]*/latest\.json')
