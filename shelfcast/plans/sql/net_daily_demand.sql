WITH credits AS (
    SELECT *, (
        SELECT max(invoice_date) FROM sales
        WHERE sales.stock_code = history.stock_code AND sales.customer_id = history.customer_id
            AND sales.invoice_ts <= history.invoice_ts
    ) AS sale_date
    FROM history
    WHERE quantity < 0 AND price > 0 AND starts_with(invoice, 'C')
        AND regexp_matches(stock_code, '^[0-9]{5}') AND invoice_ts IS NOT NULL
),
bookings AS (
    SELECT stock_code, invoice_date, quantity, 'sale' AS kind
    FROM sales
    WHERE invoice_date IS NOT NULL
    UNION ALL
    SELECT stock_code, coalesce(sale_date, invoice_ts::DATE), quantity,
        if(sale_date IS NULL, 'unmatched', 'matched')
    FROM credits
)
SELECT stock_code, invoice_date,
    sum(if(kind = 'sale', quantity, 0))::BIGINT AS units_sold,
    sum(if(kind = 'matched', -quantity, 0))::BIGINT AS matched_returns,
    sum(if(kind = 'unmatched', -quantity, 0))::BIGINT AS unmatched_returns,
    sum(quantity)::BIGINT AS net_units
FROM bookings
GROUP BY ALL
