WITH kept AS (
    FROM scored
    QUALIFY champion_prediction IS NOT NULL
        OR count(champion_prediction) OVER (PARTITION BY eval_id) = 0
)
SELECT eval_id, count(*) AS n_rows,
    avg(abs(units_sold - prediction)) AS challenger_mae,
    avg(abs(units_sold - champion_prediction)) AS champion_mae,
    if(champion_mae = 0, 0, 100 * (1 - challenger_mae / champion_mae)) AS gain_pct,
    coalesce(gain_pct >= 1, true) AS promoted
FROM kept
GROUP BY eval_id
