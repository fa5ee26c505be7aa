SELECT stock_code, description, count(*) AS n_lines,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date,
    row_number() OVER (
        PARTITION BY stock_code ORDER BY n_lines DESC, description NULLS LAST
    )::INT AS frequency_rank
FROM sales
GROUP BY stock_code, description
