-- uses: daily_sales
WITH marked AS (
    SELECT id, date, sales,
        row_number() OVER series - row_number() OVER (PARTITION BY id, sales = 0 ORDER BY date) AS run,
        max(sales) OVER series > 0 AS has_sold,
        avg(sales) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_before,
        max(date) OVER (PARTITION BY id) AS last_date
    FROM daily_sales
    WINDOW series AS (PARTITION BY id ORDER BY date)
)
SELECT id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
    max(date) = max(last_date) AS ongoing, arg_min(mean_before, date) AS prior_mean
FROM marked
WHERE sales = 0 AND has_sold
GROUP BY id, run
HAVING count(*) >= 7
