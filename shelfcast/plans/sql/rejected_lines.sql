SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
    if(quantity > 0, [], ['quantity'])
    || if(price > 0, [], ['price'])
    || if(NOT starts_with(invoice, 'C'), [], ['invoice'])
    || if(regexp_matches(stock_code, '^[0-9]{5}'), [], ['stock_code']) AS reasons
FROM history
WHERE NOT is_sale
