-- uses: priced_days
WITH marked AS (
    SELECT id, sales, own_price IS NULL AS in_gap,
        count(own_price) OVER (PARTITION BY id ORDER BY date) AS priced_before,
        count(own_price) OVER (PARTITION BY id ORDER BY date DESC) AS priced_after
    FROM priced_days
),
measured AS (
    SELECT *, count(*) FILTER (in_gap) OVER (PARTITION BY id, priced_before) AS gap FROM marked
)
SELECT id,
    count(*) FILTER (NOT in_gap) AS priced_days,
    count(*) FILTER (in_gap AND priced_before > 0) AS forward_days,
    count(*) FILTER (in_gap AND priced_before = 0 AND priced_after > 0) AS backward_days,
    count(*) FILTER (in_gap AND priced_before = 0 AND priced_after = 0) AS zero_days,
    max(gap) AS longest_gap,
    coalesce(sum(sales) FILTER (in_gap), 0)::BIGINT AS unpriced_sales
FROM measured
GROUP BY id
