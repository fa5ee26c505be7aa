WITH RECURSIVE queue AS MATERIALIZED (
    SELECT model_key, run_id, mae, starting_mae,
        row_number() OVER (PARTITION BY model_key ORDER BY trained_at, run_id) AS turn
    FROM gated_runs
),
turns AS (
    SELECT NULL::BIGINT AS run_id, model_key, starting_mae AS challenger_mae,
        NULL::DOUBLE AS champion_mae, NULL::DOUBLE AS gain_pct, true AS promoted,
        0::BIGINT AS version, 0::BIGINT AS turn
    FROM queue
    WHERE queue.turn = 1
    UNION ALL
    SELECT queue.run_id, queue.model_key, queue.mae,
        if(promoted, challenger_mae, champion_mae) AS bar,
        if(bar = 0, 0, 100 * (1 - queue.mae / bar)) AS gain,
        coalesce(gain >= 1, true) AS wins, version + wins::INT, queue.turn
    FROM turns
    JOIN queue ON queue.model_key = turns.model_key AND queue.turn = turns.turn + 1
)
SELECT * EXCLUDE (turn) FROM turns WHERE turn > 0
