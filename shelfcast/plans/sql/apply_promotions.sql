WITH newest AS (
    SELECT DISTINCT ON (model_key) * FROM usable_runs ORDER BY trained_at DESC, run_id DESC
)
SELECT * EXCLUDE (promoted) FROM (
    SELECT model_key,
        CASE
            WHEN champions.model_key IS NULL THEN 'inserted'
            WHEN champions.mae IS NULL THEN 'unreadable'
            WHEN champions.mae <> 0 AND 100 * (1 - newest.mae / champions.mae) >= 1 THEN 'replaced'
            ELSE 'kept'
        END AS action,
        action IN ('inserted', 'replaced') AS promoted,
        if(promoted, newest.run_id, NULL) AS run_id,
        if(promoted, newest.mae, champions.mae) AS mae,
        if(promoted, newest.report, champions.report) AS report,
        coalesce(if(promoted, newest.model_path, NULL), champions.model_path) AS model_path
    FROM champions
    FULL JOIN newest USING (model_key)
)
