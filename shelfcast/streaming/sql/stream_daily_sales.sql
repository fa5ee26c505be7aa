SELECT stock_code, invoice_date, sum(quantity) AS units_sold, sum(revenue) AS revenue,
    count(DISTINCT invoice) AS n_orders, max(received_at) AS last_received_at
FROM all_sales
WHERE batch_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
