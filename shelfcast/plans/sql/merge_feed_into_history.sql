-- uses: daily_sales, feed_days
SELECT id, date,
    coalesce(feed.sales, wide.sales) AS sales,
    CASE WHEN feed.sales IS NULL THEN 'wide' WHEN wide.sales IS NULL THEN 'new' ELSE 'restated' END AS source,
    if(feed.sales IS NULL, NULL, wide.sales) AS previous_sales
FROM daily_sales AS wide FULL JOIN feed_days AS feed USING (id, date)
