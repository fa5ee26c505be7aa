SELECT date_trunc('week', invoice_date)::DATE AS week_start, count(*) AS n_rows,
    avg(abs(units_sold - prediction)) AS mae,
    sqrt(avg((units_sold - prediction) ^ 2)) AS rmse,
    avg(abs(units_sold - lag_7)) AS baseline_mae,
    mae > baseline_mae AS alert
FROM scored
WHERE row_no > 7
GROUP BY week_start
