"""Jobs that evaluate baselines and logged forecasts without training a model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baselines, scoring
from shelfcast.operators.features import rows_with_full_lags
from shelfcast.operators.promotion import MIN_GAIN_PCT
from shelfcast.plans.inputs import read_scored_log, read_series
from shelfcast.sources.tables import read_table


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal-naive and other simple baselines on every historical holdout."""
    return baselines.backtest(read_series(spark, data_dir))


def recursive_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next four weeks with the seasonal-naive and rolling-mean methods."""
    return baselines.forecast_baselines(read_series(spark, data_dir))


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate exponential smoothing on each series as an additional baseline."""
    return baselines.score_smoothing(read_series(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged evaluation against actual demand and the seasonal-naive baseline."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    features_df = rows_with_full_lags(read_series(spark, data_dir))
    return scoring.evaluation_metrics(scoring.join_actuals(forecast_log, features_df))


def forecast_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down forecast errors by product, weekday and month."""
    return scoring.error_breakdown(read_scored_log(spark, data_dir))


def same_holdout_gate(
    spark: SparkSession, data_dir: str, *, min_gain_pct: float = MIN_GAIN_PCT
) -> DataFrame:
    """Evaluate each challenger on the rows its champion also predicted, for a fair comparison."""
    return scoring.gate_on_same_rows(read_scored_log(spark, data_dir), min_gain_pct)


def gate_confidence(
    spark: SparkSession, data_dir: str, *, min_gain_pct: float = MIN_GAIN_PCT
) -> DataFrame:
    """Report whether the error difference behind each promotion decision is significant."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return scoring.paired_comparison(
        read_scored_log(spark, data_dir), forecast_log, min_gain_pct
    )
