-- uses: daily_sales
WITH numbered AS (
    SELECT id, date,
        row_number() OVER series - 28 AS train_rows,
        row_number() OVER (PARTITION BY id ORDER BY date DESC) - 1 AS rows_after,
        nth_value(date, 29) OVER series AS first_feature_date,
        lead(date, 1) OVER series AS test_start,
        lead(date, 28) OVER series AS test_end
    FROM daily_sales
    WINDOW series AS (PARTITION BY id ORDER BY date)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS fold,
    date AS train_end, test_start, test_end, train_rows
FROM numbered
WHERE rows_after IN (28, 56, 84) AND date - first_feature_date >= 180
