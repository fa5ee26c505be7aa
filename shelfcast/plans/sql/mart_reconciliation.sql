SELECT date_trunc('month', invoice_ts)::DATE AS month_start,
    CASE
        WHEN invoice IS NULL THEN 'no_invoice'
        WHEN starts_with(invoice, 'C') THEN 'cancelled'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
        WHEN price IS NULL OR price <= 0 THEN 'bad_price'
        WHEN NOT is_sale THEN 'not_product'
        WHEN best_sellers.stock_code IS NOT NULL THEN 'in_mart'
        ELSE 'outside_top'
    END AS fate,
    count(*) AS n_lines, sum(coalesce(quantity, 0))::BIGINT AS units
FROM history
LEFT JOIN best_sellers USING (stock_code)
GROUP BY ALL
