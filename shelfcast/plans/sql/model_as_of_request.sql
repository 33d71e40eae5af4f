-- uses: metadata_files
SELECT request_id, series_id,
    first(version ORDER BY modified_at DESC, version DESC) AS version,
    (epoch_us(requested_at) - epoch_us(max(modified_at))) // 1000000 AS age_seconds,
    count(modified_at) AS versions_available
FROM (SELECT DISTINCT * FROM series_requests)
LEFT JOIN metadata_files ON series_key = replace(series_id, '/', '_') AND modified_at <= requested_at
GROUP BY request_id, series_id, requested_at
