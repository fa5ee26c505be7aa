WITH observations AS (
    FROM (SELECT split, COLUMNS('units_sold|lag_.*|rolling_.*')::DOUBLE FROM frame)
    UNPIVOT (
        value FOR feature IN (units_sold, lag_1, lag_7, lag_28, rolling_mean_7, rolling_mean_28)
    )
),
shares AS (
    SELECT *,
        count(*) FILTER (split = 'train') OVER upto
            / count(*) FILTER (split = 'train') OVER whole AS train_share,
        count(*) FILTER (split = 'test') OVER upto
            / count(*) FILTER (split = 'test') OVER whole AS test_share
    FROM observations
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
    avg(value) FILTER (split = 'train') AS train_mean,
    avg(value) FILTER (split = 'test') AS test_mean,
    max(abs(train_share - test_share)) AS ks_distance
FROM shares
GROUP BY feature
HAVING count(DISTINCT split) = 2
