WITH RECURSIVE queue AS MATERIALIZED (
    SELECT model_key, run_id, mae, starting_mae,
        row_number() OVER (PARTITION BY model_key ORDER BY trained_at, run_id) AS turn
    FROM gated_runs
),
turns AS (
    SELECT model_key, unnest([0, 1, 2, 5, 10]) AS threshold_pct, 0::BIGINT AS turn,
        false AS promoted, starting_mae AS bar, NULL::BIGINT AS run_id, NULL::DOUBLE AS run_mae
    FROM queue
    WHERE queue.turn = 1
    UNION ALL
    SELECT queue.model_key, threshold_pct, queue.turn,
        coalesce(if(bar = 0, 0, 100 * (1 - mae / bar)) >= threshold_pct, true) AS wins,
        if(wins, mae, bar), queue.run_id, mae
    FROM turns
    JOIN queue ON queue.model_key = turns.model_key AND queue.turn = turns.turn + 1
)
SELECT model_key, threshold_pct, count(*) FILTER (promoted) AS n_promotions,
    arg_max(run_id, turn) FILTER (promoted) AS final_run_id,
    arg_max(bar, turn) AS final_mae, min(run_mae) AS best_mae
FROM turns
GROUP BY ALL
