SELECT stock_code, row_number() OVER (ORDER BY sum(quantity) DESC, stock_code)::INT AS sales_rank,
    sum(quantity)::BIGINT AS total_quantity, max(invoice_ts) AS last_sale_ts
FROM sales
GROUP BY stock_code
QUALIFY sales_rank <= 50
