-- uses: daily_sales, walk_forward_folds
WITH launched AS (
    SELECT id, date, sales - lag(sales) OVER (PARTITION BY id ORDER BY date) AS change
    FROM daily_sales AS day
    WHERE date >= (SELECT min(date) FROM daily_sales WHERE id = day.id AND sales > 0)
),
scales AS (
    SELECT folds.id, fold, count(change) AS n_changes,
        nullif(avg(abs(change)), 0) AS absolute, nullif(avg(change ** 2), 0) AS squared
    FROM walk_forward_folds AS folds LEFT JOIN launched ON launched.id = folds.id AND date <= train_end
    GROUP BY ALL
)
SELECT id, fold, n_changes,
    avg(abs(test.sales - known.sales)) AS mae,
    mae / absolute AS mase,
    sqrt(avg((test.sales - known.sales) ** 2) / squared) AS rmsse
FROM walk_forward_folds
JOIN scales USING (id, fold)
JOIN daily_sales AS known USING (id)
JOIN daily_sales AS test USING (id)
WHERE known.date = train_end AND test.date BETWEEN test_start AND test_end
GROUP BY id, fold, n_changes, absolute, squared
