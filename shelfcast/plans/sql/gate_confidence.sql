WITH days AS (
    SELECT eval_id, invoice_date,
        sum(abs(units_sold - prediction)) AS challenger_error,
        sum(abs(units_sold - champion_prediction)) AS champion_error,
        champion_error - challenger_error AS advantage
    FROM scored
    WHERE champion_prediction IS NOT NULL
    GROUP BY eval_id, invoice_date
)
SELECT eval_id,
    count(advantage) AS n_days,
    if(sum(champion_error) = 0, 0, 100 * (1 - sum(challenger_error) / sum(champion_error)))
        AS gain_pct,
    coalesce(gain_pct >= 1, eval_id IN (SELECT eval_id FROM scored)) AS promoted,
    CASE WHEN stddev(advantage) > 1e-9 * abs(avg(advantage))
        THEN avg(advantage) * sqrt(n_days) / stddev(advantage) END AS lead,
    -- Student's t at 97.5%, by degrees of freedom.
    CASE WHEN n_days > 31 THEN 1.96 + 2.46 / (n_days - 1) WHEN n_days > 1 THEN [
        12.706, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262, 2.228,
        2.201, 2.179, 2.160, 2.145, 2.131, 2.120, 2.110, 2.101, 2.093, 2.086,
        2.080, 2.074, 2.069, 2.064, 2.060, 2.056, 2.052, 2.048, 2.045, 2.042
    ][n_days - 1] END::DOUBLE AS lead_needed,
    CASE WHEN coalesce(abs(lead) >= lead_needed, n_days >= 6) THEN
        CASE sign(avg(advantage)) WHEN 1 THEN 'challenger' WHEN -1 THEN 'champion' END
    END AS clearly_better
FROM (SELECT DISTINCT eval_id FROM forecast_log) LEFT JOIN days USING (eval_id)
GROUP BY eval_id
