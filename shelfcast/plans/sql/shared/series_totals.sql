-- uses: daily_sales
SELECT id, store_id, sum(sales)::BIGINT AS total_sales FROM daily_sales GROUP BY ALL
