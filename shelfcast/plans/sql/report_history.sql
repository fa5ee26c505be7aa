WITH runs AS (
    SELECT reports.run_id, reports.model_key, reports.model_path, usable_runs.document
    FROM reports
    LEFT JOIN usable_runs USING (run_id)
    WHERE run_id IS NOT NULL
)
SELECT run_id, model_key, document IS NOT NULL AS usable,
    try_cast((document -> 'mae')::VARCHAR AS DOUBLE) AS mae,
    try_cast((document -> 'rmse')::VARCHAR AS DOUBLE) AS rmse,
    try_cast((document -> 'baseline_mae')::VARCHAR AS DOUBLE) AS baseline_mae,
    try_cast((document -> 'mae_improvement_pct')::VARCHAR AS DOUBLE) AS mae_improvement_pct,
    try_cast(regexp_extract((document -> 'n_train'), '^-?\d+$') AS BIGINT) AS n_train,
    try_cast(regexp_extract((document -> 'n_test'), '^-?\d+$') AS BIGINT) AS n_test,
    try_cast(regexp_extract((document -> 'n_series'), '^-?\d+$') AS BIGINT) AS n_series,
    try_cast((document -> 'trained_at')::VARCHAR AS DOUBLE) AS trained_at,
    model_path
FROM runs
