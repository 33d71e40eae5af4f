-- uses: series_totals, metadata_files, unpivot_sales
WITH saved AS (
    SELECT id, total_sales, max(modified_at) AS saved_at
    FROM series_totals LEFT JOIN metadata_files ON series_key = replace(id, '/', '_')
    WHERE total_sales >= 500
    GROUP BY ALL
)
SELECT saved.id, if(saved_at IS NULL, 'no_model', 'restated') AS reason, total_sales, saved_at,
    count(DISTINCT d) AS restated_days
FROM saved LEFT JOIN (SELECT * FROM sales_feed SEMI JOIN unpivot_sales USING (d)) AS posting
    ON posting.id = saved.id AND posted_at > saved_at
GROUP BY ALL
HAVING saved_at IS NULL OR restated_days > 0
