WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT date_trunc('week', invoice_date)::DATE + 7 AS run_date FROM sales)
    WHERE run_date IS NOT NULL
),
lists AS (
    SELECT run_date, previous_run, stock_code, sum(quantity)::BIGINT AS total_quantity,
        row_number() OVER (
            PARTITION BY run_date ORDER BY total_quantity DESC, stock_code
        )::INT AS sales_rank
    FROM runs
    JOIN sales ON invoice_date < run_date
    GROUP BY run_date, previous_run, stock_code
    QUALIFY sales_rank <= 50
)
SELECT this.* EXCLUDE (previous_run), earlier.sales_rank AS previous_rank
FROM lists AS this
LEFT JOIN lists AS earlier
    ON earlier.stock_code = this.stock_code AND earlier.run_date = this.previous_run
