-- uses: daily_sales
WITH numbered AS (
    SELECT id, sales, date, row_number() OVER (PARTITION BY id ORDER BY date DESC) AS days_left FROM daily_sales
),
demands AS (
    SELECT *,
        coalesce(
            lag(days_left) OVER (PARTITION BY id ORDER BY date) - days_left, days_left / count(*) OVER (PARTITION BY id)
        ) AS wait
    FROM numbered
    WHERE sales > 0
)
SELECT id, count(wait) AS n_demands,
    list_reduce(list(sales::DOUBLE ORDER BY date), lambda level, x: level + 0.1 * (x - level)) AS demand_size,
    list_reduce(list(wait::DOUBLE ORDER BY date), lambda level, x: level + 0.1 * (x - level)) AS demand_interval,
    coalesce(0.95 * demand_size / demand_interval, 0) AS daily_rate
FROM (SELECT DISTINCT id FROM daily_sales) LEFT JOIN demands USING (id)
GROUP BY id
