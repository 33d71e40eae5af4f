-- uses: daily_sales
WITH launched AS (
    SELECT id, date, greatest(sales, 0) AS demand
    FROM daily_sales
    QUALIFY max(sales) OVER (PARTITION BY id ORDER BY date) > 0
),
leads AS (
    SELECT id, (sum(demand) OVER lead_time)::BIGINT AS lead_demand
    FROM launched
    WINDOW lead_time AS (PARTITION BY id ORDER BY date ROWS 6 PRECEDING)
    QUALIFY count(*) OVER lead_time = 7
),
points AS (
    SELECT id, list(lead_demand ORDER BY lead_demand)[(95 * count(*) + 99) // 100] AS reorder_point
    FROM leads
    GROUP BY id
)
SELECT id,
    count(*) AS n_windows,
    avg(lead_demand) AS mean_lead_demand,
    reorder_point,
    greatest(reorder_point - mean_lead_demand, 0) AS safety_stock,
    count(*) FILTER (lead_demand > reorder_point) AS short_windows
FROM leads JOIN points USING (id)
GROUP BY id, reorder_point
