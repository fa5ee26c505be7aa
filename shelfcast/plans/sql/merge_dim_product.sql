WITH current_names AS (
    SELECT DISTINCT ON (stock_code) stock_code, description
    FROM (SELECT stock_code, description, count(*) AS n_lines FROM all_sales GROUP BY ALL)
    ORDER BY n_lines DESC, description NULLS LAST
)
SELECT stock_code, current_names.description, product_names.description AS old_description,
    CASE
        WHEN product_names.stock_code IS NULL THEN 'inserted'
        WHEN current_names.description IS DISTINCT FROM old_description THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM current_names
LEFT JOIN product_names USING (stock_code)
