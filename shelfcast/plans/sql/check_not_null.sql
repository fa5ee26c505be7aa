SELECT * FROM (
    SELECT unnest([
            if(invoice IS NULL, 'invoice', NULL), if(quantity IS NULL, 'quantity', NULL),
            if(price IS NULL, 'price', NULL), if(invoice_ts IS NULL, 'invoice_ts', NULL)
        ]) AS failed_column,
        batch_id, invoice, stock_code, quantity, invoice_ts, price
    FROM all_lines
)
WHERE failed_column IS NOT NULL
