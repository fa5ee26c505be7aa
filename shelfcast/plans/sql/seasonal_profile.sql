WITH days AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY stock_code) AS overall_mean FROM lagged_series
)
SELECT stock_code, season_kind, season, count(*) AS n_days, avg(units_sold) AS mean_units,
    if(overall_mean > 0, mean_units / overall_mean, NULL) AS seasonal_index
FROM days UNPIVOT (season FOR season_kind IN (day_of_week, month))
GROUP BY stock_code, season_kind, season, overall_mean
