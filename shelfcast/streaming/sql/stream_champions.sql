WITH RECURSIVE queue AS MATERIALIZED (
    SELECT model_key, run_id, mae,
        row_number() OVER (PARTITION BY model_key ORDER BY run_id) AS turn
    FROM gated_runs
),
states AS (
    SELECT model_key, NULL::BIGINT AS run_id, mae, 0::BIGINT AS n_runs, 0::BIGINT AS n_promotions
    FROM (SELECT model_key, mae FROM champions UNION SELECT model_key, starting_mae FROM gated_runs)
    UNION ALL
    SELECT model_key, if(wins, next_id, run_id), if(wins, next_mae, mae),
        n_runs + 1, n_promotions + wins::INT
    FROM (
        SELECT states.*, queue.run_id AS next_id, queue.mae AS next_mae,
            states.mae IS NULL
            OR (states.mae <> 0 AND 100 * (1 - queue.mae / states.mae) >= 1) AS wins
        FROM states
        JOIN queue ON queue.model_key = states.model_key AND queue.turn = states.n_runs + 1
    )
)
FROM states
QUALIFY n_runs = max(n_runs) OVER (PARTITION BY model_key) AND mae IS NOT NULL
