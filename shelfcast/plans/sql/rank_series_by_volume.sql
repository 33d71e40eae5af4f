-- uses: daily_sales
WITH totals AS (
    SELECT id,
        sum(sales)::BIGINT AS total_sales,
        count(*) AS n_days,
        count(*) FILTER (sales > 0) AS selling_days,
        min(date) FILTER (sales > 0) AS first_sale,
        max(date) FILTER (sales > 0) AS last_sale
    FROM daily_sales
    GROUP BY id
)
SELECT *,
    row_number() OVER best_first AS sales_rank,
    (sum(total_sales) OVER best_first)::BIGINT AS cumulative_sales,
    total_sales >= 500 AS has_volume,
    has_volume AND sales_rank <= 20 AS selected
FROM totals
WINDOW best_first AS (ORDER BY total_sales DESC, id)
