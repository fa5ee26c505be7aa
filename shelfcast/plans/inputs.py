"""Readers that load shared job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.scoring import join_actuals
from shelfcast.operators.series import aggregate_daily_demand
from shelfcast.operators.staging import dated_sales, stage_sales
from shelfcast.sources.balance import repartition_documents
from shelfcast.sources.reports import parse_champions, parse_runs
from shelfcast.sources.tables import read_table, stack


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines from the cached history."""
    return read_table(spark, data_dir, "invoice_lines")


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with incremental batches. Historical lines have a null ``batch_id``."""
    return stack(
        read_history(spark, data_dir), read_table(spark, data_dir, "line_batches")
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical sale lines."""
    return stage_sales(read_history(spark, data_dir))


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical sale lines with a non-null date."""
    return dated_sales(read_history(spark, data_dir))


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read depot-reported demand, aggregated to one row per product and day."""
    return aggregate_daily_demand(read_table(spark, data_dir, "daily_demand"))


def read_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to actuals, keeping only those with a known actual."""
    return join_actuals(
        read_table(spark, data_dir, "forecast_log"), read_series(spark, data_dir)
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded training runs and parse their reports, without deduplicating."""
    return parse_runs(
        repartition_documents(
            read_table(spark, data_dir, "challenger_reports"), "run_id"
        )
    )


def read_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each model's champion from before the recorded training runs."""
    return parse_champions(read_table(spark, data_dir, "champion_records"))
