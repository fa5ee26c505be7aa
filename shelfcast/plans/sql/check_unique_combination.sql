SELECT stock_code, invoice_date, count(*) AS n_rows, count(DISTINCT [units_sold]) AS n_values
FROM daily_demand
GROUP BY ALL
HAVING n_rows > 1
