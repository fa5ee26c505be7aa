WITH days AS (
    SELECT *,
        invoice_date - lag(invoice_date) OVER by_date - 1 AS gap,
        invoice_date - lag(invoice_date, 7) OVER by_date = 7 AS aligned,
        count(*) OVER (PARTITION BY stock_code, invoice_date - row_no::INT) AS run_length
    FROM lagged_series
    WINDOW by_date AS (PARTITION BY stock_code ORDER BY invoice_date)
)
SELECT stock_code, count(*) AS n_rows,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date,
    (last_date - first_date + 1 - n_rows)::INT AS missing_days,
    coalesce(max(gap), 0)::INT AS longest_gap,
    max(run_length)::INT AS longest_run,
    (max(last_date) OVER () - last_date)::INT AS idle_days,
    count(*) FILTER (row_no > 28) AS frame_rows,
    count(*) FILTER (row_no > 28 AND aligned) AS aligned_rows
FROM days
GROUP BY stock_code
