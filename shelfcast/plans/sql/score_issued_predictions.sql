-- uses: issued_predictions
SELECT id, model, train_end, count(error) AS n_days,
    if(n_days > 0, coalesce(avg(abs(error / nullif(sales, 0))), 'inf'), NULL) AS mape,
    sqrt(avg(error ** 2)) AS rmse,
    avg(error) AS bias
FROM issued_predictions
GROUP BY ALL
