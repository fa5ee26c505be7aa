WITH RECURSIVE paths AS (
    SELECT stock_code, 0 AS horizon, max(invoice_date) AS forecast_date,
        list(units_sold::DOUBLE ORDER BY invoice_date)[-7:] AS naive, naive AS mean
    FROM series
    GROUP BY stock_code
    HAVING count(*) >= 7
    UNION ALL
    SELECT stock_code, horizon + 1, forecast_date + 1,
        naive || [greatest(naive[-7], 0)], mean || [greatest(list_avg(mean[-7:]), 0)]
    FROM paths
    WHERE horizon < 28
)
SELECT stock_code, horizon, forecast_date, naive[-1] AS naive_forecast, mean[-1] AS mean_forecast
FROM paths
WHERE horizon > 0
