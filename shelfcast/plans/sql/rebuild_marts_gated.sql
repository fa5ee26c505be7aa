WITH marked AS (
    SELECT *,
        invoice IS NULL OR quantity IS NULL OR price IS NULL OR invoice_ts IS NULL
        OR (is_sale AND quantity < 1) AS faulty
    FROM all_lines
),
inputs AS (
    SELECT 1 AS build_no, * FROM marked WHERE batch_id IS NULL
    UNION ALL
    SELECT 2, * FROM marked
    UNION ALL
    SELECT 3, * FROM marked
    QUALIFY batch_id IS NULL OR NOT bool_or(faulty) OVER (PARTITION BY batch_id)
),
products AS (
    SELECT build_no, stock_code, sum(quantity) AS units, count(DISTINCT invoice_ts::DATE) AS days,
        row_number() OVER (PARTITION BY build_no ORDER BY units DESC, stock_code) <= 50 AS in_mart
    FROM inputs
    WHERE is_sale
    GROUP BY build_no, stock_code
),
sizes AS (
    SELECT build_no AS last_built, count(*) AS dim_rows,
        (sum(days) FILTER (in_mart))::BIGINT AS fct_rows, sum(units) FILTER (in_mart) AS fct_units
    FROM products
    GROUP BY build_no
),
builds AS (
    SELECT build_no, if(bool_or(faulty), 'blocked', 'built') AS status, count(*) AS raw_rows,
        max(if(status = 'built', build_no, NULL)) OVER (ORDER BY build_no) AS last_built
    FROM inputs
    GROUP BY build_no
)
SELECT build_no, status, raw_rows, dim_rows, fct_rows, fct_units
FROM builds
LEFT JOIN sizes USING (last_built)
