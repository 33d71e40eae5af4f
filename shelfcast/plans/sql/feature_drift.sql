-- uses: feature_values
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY id, feature ORDER BY date DESC) <= 28 AS is_recent
    FROM feature_values
),
training AS (
    SELECT id, feature, avg(value) AS train_mean, stddev_samp(value) AS train_std,
        min(value) AS lowest, max(value) AS highest
    FROM aged
    WHERE NOT is_recent
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT id, feature, train_mean, train_std,
    avg(value) AS recent_mean,
    if(train_std < 1e-6, NULL, (recent_mean - train_mean) / train_std) AS shift,
    count(*) FILTER (lowest - value > 1e-9 OR value - highest > 1e-9) AS n_outside
FROM aged JOIN training USING (id, feature)
WHERE is_recent
GROUP BY id, feature, train_mean, train_std
