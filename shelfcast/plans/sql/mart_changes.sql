WITH inputs AS (
    SELECT 'old' AS side, * FROM all_sales WHERE batch_id IS NULL
    UNION ALL
    SELECT 'new', * FROM all_sales
),
days AS (
    SELECT side, stock_code, invoice_date, sum(quantity) AS units,
        count(DISTINCT invoice) AS orders,
        sum(units) OVER (PARTITION BY side, stock_code) AS total
    FROM inputs
    WHERE invoice_date IS NOT NULL
    GROUP BY side, stock_code, invoice_date
),
marts AS (
    FROM days QUALIFY dense_rank() OVER (PARTITION BY side ORDER BY total DESC, stock_code) <= 50
)
SELECT stock_code, invoice_date,
    CASE
        WHEN was.side IS NULL THEN 'added' WHEN now.side IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    was.units AS old_units, was.orders AS old_orders,
    now.units AS new_units, now.orders AS new_orders
FROM (FROM marts WHERE side = 'old') AS was
FULL JOIN (FROM marts WHERE side = 'new') AS now USING (stock_code, invoice_date)
WHERE was.units IS DISTINCT FROM now.units OR was.orders IS DISTINCT FROM now.orders
