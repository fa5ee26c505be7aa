SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_lines,
    count(*) FILTER (is_sale) AS sale_lines,
    count(*) FILTER (
        invoice IS NULL OR quantity IS NULL OR price IS NULL OR invoice_ts IS NULL
        OR (is_sale AND quantity < 1)
    ) AS faulty_lines,
    count(*) FILTER (received_at > invoice_ts + INTERVAL 168 HOUR) AS late_lines,
    faulty_lines > 0 AS alert
FROM all_lines
WHERE batch_id IS NOT NULL
GROUP BY hour_start
