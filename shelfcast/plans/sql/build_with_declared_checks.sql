-- With whole quantities, clean raw lines imply that all later standard checks pass.
WITH fact AS (
    SELECT stock_code, invoice_date, sum(quantity) AS units_sold, count(DISTINCT invoice) AS n_orders
    FROM sales
    WHERE stock_code IN (FROM best_sellers)
    GROUP BY ALL
),
counted (rule_id, relation_name, depth, n) AS (
    SELECT NULL, 'transactions', 0, count(*) FROM history
    WHERE invoice IS NULL OR quantity IS NULL OR price IS NULL OR invoice_ts IS NULL
    UNION ALL SELECT 1, 'transactions', 0, count(*) FROM history WHERE customer_id < 1
    UNION ALL SELECT 2, 'stg_transactions', 1, count(*) FROM sales WHERE revenue <= 0
    UNION ALL SELECT 3, 'stg_transactions', 1, count(*) FROM sales WHERE price > 10000
    UNION ALL SELECT 4, 'dim_product', 2, count(*) FROM product_names WHERE description IS NULL
    UNION ALL SELECT 5, 'dim_product', 2, count(description)
    FROM (SELECT description FROM product_names GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 6, 'fct_daily_sales', 2, count(*) FROM fact WHERE units_sold > 1000
    UNION ALL SELECT 7, 'fct_daily_sales', 2, count(*) FROM fact WHERE n_orders < 1
),
judged AS (
    SELECT *, if(depth > min(depth) FILTER (n > 0) OVER (), NULL, n) AS failures,
        max(n) OVER () = 0 AS may_train
    FROM counted
)
SELECT rule_id::BIGINT AS rule_id, relation_name,
    CASE WHEN failures > 0 THEN 'failed' WHEN failures = 0 THEN 'passed' ELSE 'skipped' END AS status,
    failures, may_train
FROM judged
WHERE rule_id IS NOT NULL
