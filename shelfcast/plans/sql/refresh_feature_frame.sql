WITH days AS (
    SELECT stock_code, invoice_date, sum(quantity) AS units_sold, count(batch_id) > 0 AS touched
    FROM all_sales
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (touched),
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
    AND invoice_date >= min(invoice_date) FILTER (touched) OVER (PARTITION BY stock_code)
