SELECT batch_id, count(*) AS n_lines,
    n_lines - count(invoice) AS null_invoice,
    n_lines - count(quantity) AS null_quantity,
    n_lines - count(price) AS null_price,
    n_lines - count(invoice_ts) AS null_invoice_ts,
    count(*) FILTER (is_sale AND quantity < 1) AS small_quantity,
    null_invoice + null_quantity + null_price + null_invoice_ts + small_quantity = 0 AS accepted
FROM all_lines
WHERE batch_id IS NOT NULL
GROUP BY batch_id
