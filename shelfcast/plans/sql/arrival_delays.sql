SELECT *, sum(units) OVER (ORDER BY days_late) / sum(units) OVER () AS share_arrived
FROM (
    SELECT greatest(received_at::DATE - invoice_date, 0)::INT AS days_late,
        count(*) AS n_lines,
        sum(quantity) AS units
    FROM all_sales
    WHERE batch_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
