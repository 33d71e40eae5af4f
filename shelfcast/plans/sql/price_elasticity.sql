-- uses: priced_days, series_totals
WITH weeks AS (
    SELECT id, avg(sales) AS demand, own_price AS price
    FROM priced_days
    GROUP BY id, wm_yr_wk, own_price
    HAVING demand > 0 AND price > 0
)
SELECT id, count(price) AS n_weeks,
    if(n_weeks >= 8 AND max(price) - min(price) >= 0.001, regr_slope(ln(demand), ln(price)), NULL) AS elasticity,
    if(elasticity IS NULL, NULL, regr_intercept(ln(demand), ln(price))) AS intercept
FROM series_totals LEFT JOIN weeks USING (id)
GROUP BY id
