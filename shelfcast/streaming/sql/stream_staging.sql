SELECT batch_id, invoice, stock_code, description, quantity, invoice_ts, invoice_date, price,
    revenue, customer_id, country, (received_at::DATE - invoice_date)::INT AS days_late
FROM all_sales
WHERE batch_id IS NOT NULL
