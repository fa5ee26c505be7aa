SELECT 'quantity' AS failed_column, quantity AS failed_value,
    batch_id, invoice, stock_code, invoice_ts, is_sale AS reaches_staging
FROM all_lines
WHERE quantity < 1
UNION ALL
SELECT 'price', price, batch_id, invoice, stock_code, invoice_ts, is_sale
FROM all_lines
WHERE price <= 0
