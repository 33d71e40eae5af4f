-- uses: unpivot_sales, calendar_days
SELECT id, item_id, dept_id, cat_id, store_id, state_id, date,
    arg_min(d, (length(d), d)) AS d,
    coalesce(sum(sales), 0)::BIGINT AS sales
FROM unpivot_sales JOIN calendar_days USING (d)
GROUP BY ALL
