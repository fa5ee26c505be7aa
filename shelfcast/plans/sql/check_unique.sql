SELECT description, count(*) AS n_codes,
    min(stock_code) AS first_code, max(stock_code) AS last_code
FROM product_names
WHERE description IS NOT NULL
GROUP BY ALL
HAVING n_codes > 1
