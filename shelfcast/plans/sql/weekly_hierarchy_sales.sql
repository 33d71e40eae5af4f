-- uses: priced_days
WITH memberships AS (
    SELECT id, wm_yr_wk, sales, sell_price,
        unnest(['dept_id', 'cat_id', 'store_id', 'state_id', 'total']) AS level,
        coalesce(unnest([dept_id, cat_id, store_id, state_id, 'all']), 'unknown') AS node
    FROM priced_days
)
SELECT level, node, wm_yr_wk,
    sum(sales)::BIGINT AS units,
    fsum(sales * sell_price) AS revenue,
    count(DISTINCT id) FILTER (sales > 0) AS selling_series
FROM memberships
GROUP BY ALL
