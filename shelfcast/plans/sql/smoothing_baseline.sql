WITH RECURSIVE levels AS (
    SELECT stock_code, unnest([10, 30, 50]) AS alpha_pct, row_no, units_sold::DOUBLE AS level,
        NULL::DOUBLE AS miss
    FROM lagged_series
    WHERE row_no = 1
    UNION ALL
    SELECT today.stock_code, alpha_pct, today.row_no,
        alpha_pct / 100 * units_sold + (1 - alpha_pct / 100) * level,
        abs(units_sold - greatest(level, 0))
    FROM levels
    JOIN lagged_series AS today
        ON today.stock_code = levels.stock_code AND today.row_no = levels.row_no + 1
)
SELECT stock_code, alpha_pct, count(*) FILTER (split = 'test') AS n_test,
    avg(miss) FILTER (split = 'train') AS train_mae,
    avg(miss) FILTER (split = 'test') AS test_mae,
    arg_max(level, row_no) AS final_level
FROM levels
JOIN frame USING (stock_code, row_no)
GROUP BY ALL
