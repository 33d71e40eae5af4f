SELECT store_id, item_id, wm_yr_wk, avg(sell_price) FILTER (NOT isnan(sell_price)) AS own_price
FROM weekly_prices
GROUP BY ALL
