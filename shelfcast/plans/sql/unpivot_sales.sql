SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
