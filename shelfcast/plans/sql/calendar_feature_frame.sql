WITH calendar AS (
    SELECT stock_code,
        unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE
            AS invoice_date
    FROM series
    GROUP BY stock_code
),
days AS (
    SELECT stock_code, invoice_date, coalesce(series.units_sold, 0) AS units_sold,
        series.units_sold IS NULL AS was_missing
    FROM calendar
    LEFT JOIN series USING (stock_code, invoice_date)
)
SELECT *,
    lag(units_sold, 1) OVER by_date AS lag_1,
    lag(units_sold, 7) OVER by_date AS lag_7,
    lag(units_sold, 28) OVER by_date AS lag_28,
    avg(units_sold) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    avg(units_sold) OVER (by_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_mean_28,
    (isodow(invoice_date) - 1)::INT AS day_of_week,
    month(invoice_date)::INT AS month
FROM days
WINDOW by_date AS (PARTITION BY stock_code ORDER BY invoice_date)
QUALIFY row_number() OVER by_date > 28
