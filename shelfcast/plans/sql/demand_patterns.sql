SELECT stock_code,
    count(*) AS sale_days,
    avg(days_since) AS days_between,
    (stddev_pop(units_sold) / avg(units_sold)) ** 2 AS variation,
    [['smooth', 'erratic'], ['intermittent', 'lumpy']]
        [1 + (days_between > 1.32)::INT][1 + (variation > 0.49)::INT] AS pattern
FROM (
    SELECT *,
        invoice_date - lag(invoice_date) OVER (PARTITION BY stock_code ORDER BY invoice_date)
            AS days_since
    FROM series
    WHERE units_sold > 0
)
GROUP BY stock_code
