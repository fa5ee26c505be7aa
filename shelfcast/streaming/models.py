"""Streaming jobs for feature updates, forecast monitoring and model promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.incremental.champions import ChampionTable
from shelfcast.incremental.errors import WeeklyErrorTable
from shelfcast.incremental.features import NextDayTable
from shelfcast.operators.scoring import LOG_KEY, clipped_predictions
from shelfcast.plans.inputs import read_champions, read_series
from shelfcast.storage.scratch import job_folder
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_changes,
    read_stream,
)


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each series' next-day features as new, late or corrected daily demand arrives."""
    job_dir = f"{job_folder(spark, out_dir)}/stream_latest_features"
    table = NextDayTable(spark, job_dir)
    apply_changes(
        read_stream(spark, data_dir, "daily_demand", pace), table.apply, job_dir, pace
    )
    return table.rows.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Evaluate predictions as they are logged and flag weeks where the baseline outperforms them.

    Uses the actuals stored when the stream starts. Log rows are deduplicated.
    """
    job_dir = f"{job_folder(spark, out_dir)}/stream_forecast_errors"
    series = read_series(spark, data_dir)
    table = WeeklyErrorTable(series, f"{job_dir}/weeks")
    log_df = read_stream(spark, data_dir, "forecast_log", pace)
    apply_changes(
        clipped_predictions(log_df).dropDuplicates(list(LOG_KEY)),
        table.apply,
        job_dir,
        pace,
    )
    return table.rows.read().select(
        "week_start", "n_rows", "mae", "rmse", "baseline_mae", "alert"
    )


def stream_champions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Evaluate incoming training reports for promotion and return each model's current champion."""
    job_dir = f"{job_folder(spark, out_dir)}/stream_champions"
    table = ChampionTable(read_champions(spark, data_dir), job_dir)
    reports_df = read_stream(spark, data_dir, "challenger_reports", pace)
    apply_changes(reports_df, table.apply, job_dir, pace)
    return table.rows.read().filter(F.col("mae").isNotNull()).drop("last_run_id")
