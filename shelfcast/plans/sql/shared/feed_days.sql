-- uses: calendar_days
SELECT id, date,
    coalesce(sum(sales), 0)::BIGINT AS sales,
    count(*) AS n_postings,
    max(posted_at) AS last_posted_at
FROM (SELECT DISTINCT * FROM sales_feed) JOIN calendar_days USING (d)
WHERE id IS NOT NULL
GROUP BY ALL
