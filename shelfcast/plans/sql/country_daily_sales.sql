WITH days AS (
    SELECT country, stock_code, invoice_date, sum(quantity)::BIGINT AS units_sold,
        sum(revenue) AS revenue, count(DISTINCT invoice) AS n_orders,
        sum(units_sold) OVER (PARTITION BY country, stock_code) AS total
    FROM sales
    GROUP BY country, stock_code, invoice_date
)
SELECT * EXCLUDE (total),
    dense_rank() OVER (PARTITION BY country ORDER BY total DESC, stock_code)::INT AS sales_rank
FROM days
QUALIFY sales_rank <= 50
