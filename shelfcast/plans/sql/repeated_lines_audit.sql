WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
            country
    ) > 1 AS surplus
    FROM history
    WHERE is_sale
)
SELECT stock_code, invoice_ts::DATE AS invoice_date,
    count(*) AS n_lines, sum(quantity)::BIGINT AS units_sold,
    count(*) FILTER (surplus) AS surplus_lines,
    (sum(quantity) FILTER (surplus))::BIGINT AS surplus_units
FROM copies
GROUP BY ALL
HAVING surplus_lines > 0
