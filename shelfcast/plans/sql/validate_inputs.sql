-- uses: unpivot_sales, calendar_days
WITH price_keys AS (
    SELECT count(*) AS n_rows, count(DISTINCT sell_price) FILTER (NOT isnan(sell_price)) AS n_prices
    FROM weekly_prices
    GROUP BY store_id, item_id, wm_yr_wk
)
SELECT 'repeated_series' AS check_name, count(*) - count(DISTINCT id) AS violations FROM sales_wide
UNION ALL SELECT 'null_cells', count(*) FROM unpivot_sales WHERE sales IS NULL
UNION ALL SELECT 'negative_cells', count(*) FROM unpivot_sales WHERE sales < 0
UNION ALL SELECT 'unknown_state', count(DISTINCT id) FROM sales_wide
    WHERE state_id IS NULL OR state_id NOT IN ('CA', 'TX', 'WI')
UNION ALL SELECT 'undated_labels', count(*) FROM (DESCRIBE sales_wide)
    WHERE starts_with(column_name, 'd_') AND column_name NOT IN (SELECT d FROM day_calendar)
UNION ALL SELECT 'calendar_gaps', coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0)
    FROM calendar_days
UNION ALL SELECT 'repeated_price_keys', count(*) FROM price_keys WHERE n_rows > 1
UNION ALL SELECT 'conflicting_price_keys', count(*) FROM price_keys WHERE n_prices > 1
UNION ALL SELECT 'suspect_prices', count(*) FROM weekly_prices
    WHERE sell_price IS NULL OR isnan(sell_price) OR sell_price <= 0
UNION ALL SELECT 'unknown_weeks', count(*) FROM weekly_prices ANTI JOIN day_calendar USING (wm_yr_wk)
UNION ALL SELECT 'orphan_prices', count(*) FROM weekly_prices ANTI JOIN sales_wide USING (store_id, item_id)
UNION ALL SELECT 'unpriced_series', count(DISTINCT id)
    FROM sales_wide ANTI JOIN weekly_prices USING (store_id, item_id)
