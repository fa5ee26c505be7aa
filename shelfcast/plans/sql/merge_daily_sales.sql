SELECT stock_code, invoice_date, sum(quantity) AS units_sold, sum(revenue) AS revenue,
    count(DISTINCT invoice) AS n_orders,
    CASE count(batch_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS action
FROM all_sales
WHERE invoice_date IS NOT NULL
GROUP BY ALL
