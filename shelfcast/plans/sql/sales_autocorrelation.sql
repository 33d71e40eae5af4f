-- uses: daily_sales
WITH numbered AS (
    SELECT id, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS place FROM daily_sales
)
SELECT later.id, lag::INT AS lag, count(earlier.sales) AS n_pairs,
    nullif(corr(later.sales, earlier.sales), 'NaN') AS correlation
FROM (SELECT *, unnest(range(1, 29)) AS lag FROM numbered) AS later
LEFT JOIN numbered AS earlier ON earlier.id = later.id AND earlier.place = later.place - lag
GROUP BY ALL
