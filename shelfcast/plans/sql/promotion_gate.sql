SELECT run_id, model_key, mae AS challenger_mae, starting_mae AS champion_mae,
    if(champion_mae = 0, 0, 100 * (1 - challenger_mae / champion_mae)) AS gain_pct,
    CASE WHEN gain_pct IS NULL THEN 'first' WHEN gain_pct >= 1 THEN 'win' ELSE 'loss' END
        AS outcome,
    outcome <> 'loss' AS promoted,
    if(
        outcome = 'first',
        'There is no champion on record, so this first model is promoted.',
        'The challenger''s MAE of ' || challenger_mae || ' against the champion''s ' || champion_mae
        || printf(' is a gain of %.2f%%, which ', round_even(gain_pct, 2) + 0.0)
        || if(promoted, 'meets', 'misses') || ' the 1.0% threshold.'
    ) AS reason
FROM gated_runs
