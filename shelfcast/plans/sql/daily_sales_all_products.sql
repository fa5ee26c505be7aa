SELECT stock_code, invoice_date, sum(quantity)::BIGINT AS units_sold, sum(revenue) AS revenue,
    count(DISTINCT invoice) AS n_orders
FROM sales
GROUP BY ALL
