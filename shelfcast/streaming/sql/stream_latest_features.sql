WITH histories AS (
    SELECT stock_code, max(invoice_date) + 1 AS next_date,
        list(units_sold ORDER BY invoice_date DESC) AS units
    FROM series
    GROUP BY stock_code
    HAVING count(*) >= 28
)
SELECT stock_code, next_date, units[1] AS lag_1, units[7] AS lag_7, units[28] AS lag_28,
    list_avg(units[:7]) AS rolling_mean_7, list_avg(units[:28]) AS rolling_mean_28,
    (isodow(next_date) - 1)::INT AS day_of_week, month(next_date)::INT AS month
FROM histories
