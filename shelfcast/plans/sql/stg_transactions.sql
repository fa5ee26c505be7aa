SELECT invoice, stock_code, description, quantity, invoice_ts, invoice_date, price, revenue,
    customer_id, country
FROM sales
