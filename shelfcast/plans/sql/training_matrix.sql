SELECT stock_code, invoice_date, split,
    [lag_1, lag_7, lag_28, rolling_mean_7, rolling_mean_28, day_of_week, month, series_id]::DOUBLE[]
        AS features,
    units_sold::DOUBLE AS label
FROM frame
