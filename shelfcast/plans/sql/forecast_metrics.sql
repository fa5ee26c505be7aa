SELECT eval_id, count(*) AS n_test, count(DISTINCT stock_code) AS n_series,
    avg(abs(units_sold - prediction)) AS mae,
    sqrt(avg((units_sold - prediction) ^ 2)) AS rmse,
    avg(abs(units_sold - lag_7)) AS baseline_mae,
    if(baseline_mae = 0, 0, 100 * (1 - mae / baseline_mae)) AS mae_improvement_pct
FROM scored
WHERE row_no > 28
GROUP BY eval_id
