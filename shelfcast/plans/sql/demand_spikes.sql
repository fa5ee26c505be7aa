SELECT stock_code, invoice_date, units_sold, rolling_mean_28,
    units_sold / greatest(rolling_mean_28, 1) AS ratio
FROM frame
WHERE ratio >= 5
