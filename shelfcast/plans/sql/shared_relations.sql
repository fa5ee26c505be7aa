-- Relations that many statements build on. This text is put in front of each of them.
WITH all_lines AS (
    SELECT * REPLACE (
        if(isnan(quantity), NULL, quantity) AS quantity,
        if(isnan(price), NULL, price) AS price,
        if(isnan(customer_id), NULL, customer_id) AS customer_id
    ),
    coalesce(
        quantity > 0 AND NOT isnan(quantity) AND price > 0 AND NOT isnan(price)
        AND NOT starts_with(invoice, 'C') AND regexp_matches(stock_code, '^[0-9]{5}'),
        false
    ) AS is_sale
    FROM (FROM invoice_lines UNION ALL BY NAME FROM line_batches)
),
all_sales AS (
    SELECT * REPLACE (regexp_replace(description, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS description),
        invoice_ts::DATE AS invoice_date,
        quantity * price AS revenue
    FROM all_lines
    WHERE is_sale
),
history AS (
    SELECT * REPLACE (quantity::BIGINT AS quantity) FROM all_lines WHERE batch_id IS NULL
),
sales AS (
    SELECT * REPLACE (quantity::BIGINT AS quantity) FROM all_sales WHERE batch_id IS NULL
),
best_sellers AS (
    SELECT stock_code FROM sales GROUP BY ALL ORDER BY sum(quantity) DESC, stock_code LIMIT 50
),
product_names AS (
    SELECT DISTINCT ON (stock_code) stock_code, description
    FROM (SELECT stock_code, description, count(*) AS n_lines FROM sales GROUP BY ALL)
    ORDER BY n_lines DESC, description NULLS LAST
),
series AS (
    SELECT stock_code, invoice_date, sum(units_sold)::BIGINT AS units_sold
    FROM daily_demand
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY ALL
),
lagged_series AS (
    SELECT *,
        lag(units_sold, 1) OVER by_date AS lag_1,
        lag(units_sold, 7) OVER by_date AS lag_7,
        lag(units_sold, 28) OVER by_date AS lag_28,
        sum(units_sold) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7
            AS rolling_mean_7,
        sum(units_sold) OVER (by_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / 28
            AS rolling_mean_28,
        (isodow(invoice_date) - 1)::INT AS day_of_week,
        month(invoice_date)::INT AS month,
        (dense_rank() OVER (ORDER BY stock_code) - 1)::INT AS series_id,
        row_number() OVER by_date AS row_no
    FROM series
    WINDOW by_date AS (PARTITION BY stock_code ORDER BY invoice_date)
),
frame AS (
    SELECT *,
        max(invoice_date) OVER () AS last_date,
        if(invoice_date > last_date - 28, 'test', 'train') AS split
    FROM lagged_series
    WHERE row_no > 28
),
scored AS (
    SELECT lagged_series.*,
        eval_id,
        greatest(prediction, 0) AS prediction,
        if(isfinite(champion_prediction), greatest(champion_prediction, 0), NULL)
            AS champion_prediction
    FROM (SELECT DISTINCT * FROM forecast_log WHERE isfinite(prediction))
    JOIN lagged_series USING (stock_code, invoice_date)
),
-- DuckDB's JSON reader accepts a bare NaN or Infinity, which strict JSON does not.
documents AS (
    SELECT *,
        if(
            json_valid(report) AND NOT regexp_matches(
                regexp_replace(report, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Infinity'
            ),
            report,
            NULL
        )::JSON AS document
    FROM (SELECT DISTINCT * FROM challenger_reports UNION ALL BY NAME FROM champion_records)
),
reports AS (
    SELECT *,
        try_cast((document -> 'mae')::VARCHAR AS DOUBLE) AS stated_mae,
        if(isfinite(stated_mae), stated_mae, NULL) AS mae,
        try_cast((document -> 'trained_at')::VARCHAR AS DOUBLE) AS trained_at
    FROM documents
),
champions AS (FROM reports WHERE run_id IS NULL),
usable_runs AS (
    FROM reports WHERE run_id IS NOT NULL AND mae IS NOT NULL AND isfinite(trained_at)
),
gated_runs AS (
    SELECT usable_runs.*, champions.mae AS starting_mae
    FROM usable_runs
    LEFT JOIN champions USING (model_key)
    WHERE champions.model_key IS NULL OR champions.mae IS NOT NULL
)
