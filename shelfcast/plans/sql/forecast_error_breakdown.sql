SELECT
    CASE
        WHEN stock_code IS NOT NULL THEN 'stock_code'
        WHEN day_of_week IS NOT NULL THEN 'day_of_week'
        WHEN month IS NOT NULL THEN 'month'
        ELSE 'all'
    END AS dimension,
    coalesce(stock_code, day_of_week::VARCHAR, month::VARCHAR, 'all') AS member,
    count(*) AS n_rows, sum(units_sold)::BIGINT AS actual_units, sum(prediction) AS predicted_units,
    avg(abs(units_sold - prediction)) AS mae,
    sqrt(avg((units_sold - prediction) ^ 2)) AS rmse,
    sum(abs(units_sold - prediction)) / nullif(sum(abs(units_sold)), 0) AS wape
FROM scored
GROUP BY GROUPING SETS (stock_code, day_of_week, month, ())
HAVING n_rows > 0
