-- uses: series_totals
SELECT store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY total_sales DESC, id))::INT AS store_rank,
    id,
    total_sales,
    total_sales / nullif(sum(total_sales) OVER (PARTITION BY store_id), 0) AS store_share
FROM series_totals
QUALIFY store_rank <= 20 AND total_sales >= 500
