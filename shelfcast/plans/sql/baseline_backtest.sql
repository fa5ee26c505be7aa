SELECT ((last_date - invoice_date) // 28)::INT AS fold, method, count(*) AS n_test,
    avg(abs(units_sold - forecast)) AS mae,
    sqrt(avg((units_sold - forecast) ^ 2)) AS rmse,
    coalesce(100 * (1 - mae / nullif(avg(abs(units_sold - baseline)), 0)), 0) AS improvement_pct
FROM (SELECT *, lag_7 AS baseline FROM frame)
UNPIVOT (forecast FOR method IN (lag_1, lag_7, lag_28, rolling_mean_7, rolling_mean_28))
GROUP BY fold, method
