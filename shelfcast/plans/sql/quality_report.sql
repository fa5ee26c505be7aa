WITH dim AS (SELECT DISTINCT stock_code FROM all_sales),
fct AS (
    SELECT stock_code, invoice_date, sum(quantity) AS units_sold
    FROM all_sales
    WHERE stock_code IN (
        SELECT stock_code FROM all_sales GROUP BY 1 ORDER BY sum(quantity) DESC, 1 LIMIT 50
    )
    GROUP BY ALL
),
results (relation_name, rule_kind, column_names, failures) AS (
    SELECT 'transactions', 'not_null', 'invoice', count(*) - count(invoice) FROM all_lines
    UNION ALL
    SELECT 'transactions', 'not_null', 'quantity', count(*) - count(quantity) FROM all_lines
    UNION ALL
    SELECT 'transactions', 'not_null', 'price', count(*) - count(price) FROM all_lines
    UNION ALL
    SELECT 'transactions', 'not_null', 'invoice_ts', count(*) - count(invoice_ts) FROM all_lines
    UNION ALL
    SELECT 'stg_transactions', 'accepted_range', 'quantity', count(*)
    FROM all_sales WHERE quantity < 1
    UNION ALL
    SELECT 'stg_transactions', 'accepted_range', 'price', count(*) FROM all_sales WHERE price <= 0
    UNION ALL
    SELECT 'dim_product', 'not_null', 'stock_code', count(*) - count(stock_code) FROM dim
    UNION ALL
    SELECT 'dim_product', 'unique', 'stock_code', count(*)
    FROM (SELECT 1 FROM dim GROUP BY stock_code HAVING count(stock_code) > 1)
    UNION ALL
    SELECT 'fct_daily_sales', 'not_null', 'stock_code', count(*) - count(stock_code) FROM fct
    UNION ALL
    SELECT 'fct_daily_sales', 'not_null', 'invoice_date', count(*) - count(invoice_date) FROM fct
    UNION ALL
    SELECT 'fct_daily_sales', 'not_null', 'units_sold', count(*) - count(units_sold) FROM fct
    UNION ALL
    SELECT 'fct_daily_sales', 'accepted_range', 'units_sold', count(*) FROM fct WHERE units_sold < 1
    UNION ALL
    SELECT 'fct_daily_sales', 'unique_combination', 'stock_code,invoice_date', count(*)
    FROM (SELECT 1 FROM fct GROUP BY stock_code, invoice_date HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
