SELECT count(*) AS stored_rows, count(price) AS priced_rows, count(customer_id) AS customer_rows,
    min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM history
