"""Jobs that parse training reports, apply the promotion gate and replay promotion history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.forecasting.registry import ModelRegistry
from shelfcast.operators import promotion, succession
from shelfcast.operators.promotion import FIRST, MIN_GAIN_PCT, UNREADABLE, WIN
from shelfcast.operators.succession import SWEEP_THRESHOLDS, TRAINING_ORDER
from shelfcast.plans.inputs import read_champions, read_runs
from shelfcast.schemas import REPORT_TYPES
from shelfcast.sources import reports
from shelfcast.sources.tables import stack
from shelfcast.storage import revisions
from shelfcast.storage.scratch import job_folder, materialize


def report_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the JSON reports into a typed table of runs, flagging those the gate cannot use.

    Usable runs are written to ``runs`` as JSON Lines and read back for the result.
    """
    folder = f"{job_folder(spark, out_dir)}/runs"
    runs = materialize(read_runs(spark, data_dir).drop("report").distinct())
    reports.write_json_runs(runs.filter("usable"), folder)
    stored_runs = reports.read_json_runs(spark, folder).withColumn(
        "usable", F.lit(True)
    )
    return stack(stored_runs, runs.filter(~F.col("usable"))).select(
        "run_id", "model_key", "usable", *REPORT_TYPES, "model_path"
    )


def promotion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_gain_pct: float = MIN_GAIN_PCT,
) -> DataFrame:
    """Compare each run independently to its stored champion, returning a decision and reason.

    Runs and champion records that cannot be compared are written to ``unusable_reports``, where
    champion records have a null ``run_id``.
    """
    unusable_report = F.when(~F.col("usable"), F.col("report"))
    runs = materialize(
        read_runs(spark, data_dir)
        .select("run_id", "model_key", "mae", unusable_report.alias("report"))
        .distinct()
    )
    champions = read_champions(spark, data_dir)
    unusable = (
        stack(runs, champions)
        .filter(F.isnull("mae"))
        .select("run_id", "model_key", "report")
    )
    revisions.write_parquet(unusable, f"{job_folder(spark, out_dir)}/unusable_reports")

    decisions = promotion.evaluate_challengers(
        runs.filter(F.col("mae").isNotNull()), champions, min_gain_pct
    )
    return decisions.filter(F.col("outcome") != UNREADABLE).select(
        "run_id",
        "model_key",
        "challenger_mae",
        "champion_mae",
        "gain_pct",
        "outcome",
        "promoted",
        "reason",
    )


def apply_promotions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_gain_pct: float = MIN_GAIN_PCT,
) -> DataFrame:
    """Promote each model's latest run if it passes the gate, and return the current champions."""
    registry = ModelRegistry(spark, f"{job_folder(spark, out_dir)}/registry")
    registry.adopt(read_champions(spark, data_dir))
    challengers = materialize(
        promotion.latest_runs(read_runs(spark, data_dir).filter("usable")).select(
            "model_key", "run_id", "mae", "report", "model_path"
        )
    )
    outcomes = registry.gate(challengers, min_gain_pct).select("model_key", "outcome")
    action = (
        F.when(F.isnull("mae"), "unreadable")
        .when(F.col("outcome") == FIRST, "inserted")
        .when(F.col("outcome") == WIN, "replaced")
        .otherwise("kept")
    )
    return (
        registry.champions()
        .join(outcomes, "model_key", "left")
        .select(
            "model_key", action.alias("action"), "run_id", "mae", "report", "model_path"
        )
    )


def promotion_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_gain_pct: float = MIN_GAIN_PCT,
) -> DataFrame:
    """Replay the gate in training order and write the promoted runs to ``champion_history``."""
    runs = read_runs(spark, data_dir).filter("usable")
    decisions = succession.replay_promotions(
        runs, read_champions(spark, data_dir), min_gain_pct
    )
    history = decisions.filter("promoted").select(
        "model_key", "version", "run_id", F.col("challenger_mae").alias("mae")
    )
    revisions.write_parquet(history, f"{job_folder(spark, out_dir)}/champion_history")
    return decisions


def promotion_threshold_sweep(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Replay the gate at several thresholds to compare champion churn against accuracy."""
    runs = read_runs(spark, data_dir).filter("usable")
    ordered_runs = succession.order_usable_runs(
        runs, read_champions(spark, data_dir), TRAINING_ORDER
    )
    return succession.final_champions(ordered_runs, thresholds).select(
        "model_key",
        F.col("min_gain_pct").cast("int").alias("threshold_pct"),
        "n_promotions",
        F.col("run_id").alias("final_run_id"),
        F.col("mae").alias("final_mae"),
        "best_mae",
    )
