-- uses: build_features
SELECT id, date, feature, value
FROM build_features UNPIVOT (value FOR feature IN (
    wday, month, year, dow, weekofyear, has_event, snap,
    sell_price, price_change_1, price_rolling_mean_7, price_rolling_mean_28,
    lag_1, lag_7, lag_14, lag_28, roll_mean_7, roll_mean_28, roll_std_7, roll_std_28
))
