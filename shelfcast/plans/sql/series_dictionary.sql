SELECT stock_code, series_id, count(*) AS n_rows, count(*) > 28 AS in_frame
FROM lagged_series
GROUP BY ALL
