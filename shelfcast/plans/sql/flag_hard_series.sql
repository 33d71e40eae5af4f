-- uses: daily_sales
WITH launched AS (
    SELECT *, max(sales) OVER (PARTITION BY id ORDER BY date) > 0 AS has_sold FROM daily_sales
),
sums AS (
    SELECT id,
        count(*) FILTER (sales > 0) AS n_demands,
        count(*) FILTER (has_sold) AS span,
        sum(sales) FILTER (sales > 0) AS total,
        n_demands * sum(sales::HUGEINT * sales) FILTER (sales > 0) - total * total AS spread
    FROM launched
    GROUP BY id
)
SELECT id, n_demands,
    span / nullif(n_demands, 0) AS mean_interval,
    spread / (total * total) AS size_cv2,
    CASE
        WHEN n_demands = 0 THEN 'no_demand'
        WHEN 100 * span >= 132 * n_demands AND 100 * spread >= 49 * total * total THEN 'lumpy'
        WHEN 100 * span >= 132 * n_demands THEN 'intermittent'
        WHEN 100 * spread >= 49 * total * total THEN 'erratic'
        ELSE 'smooth'
    END AS pattern,
    pattern <> 'smooth' AS is_hard
FROM sums
