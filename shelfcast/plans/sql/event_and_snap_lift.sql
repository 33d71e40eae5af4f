-- uses: priced_days
WITH days AS (
    SELECT * REPLACE (coalesce(cat_id, 'unknown') AS cat_id) FROM priced_days
),
occasions AS (
    SELECT DISTINCT * FROM (
        SELECT id, date, cat_id, sales,
            unnest(['event', 'event', 'event_type', 'event_type', 'snap']) AS kind,
            unnest([event_name_1, event_name_2, event_type_1, event_type_2, if(snap = 1, 'snap', NULL)]) AS driver
        FROM days
    )
    WHERE driver IS NOT NULL
),
plain AS (
    SELECT cat_id, avg(sales) AS plain_mean FROM days ANTI JOIN occasions USING (id, date) GROUP BY cat_id
)
SELECT cat_id, kind, driver, count(*) AS n_days, avg(sales) AS mean_sales, plain_mean,
    mean_sales / nullif(plain_mean, 0) AS lift
FROM occasions LEFT JOIN plain USING (cat_id)
GROUP BY cat_id, kind, driver, plain_mean
