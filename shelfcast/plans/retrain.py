"""Weekly retraining: load lines, build and validate marts, train, and run the promotion gate."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.forecasting.model import FULL_FIT, Boosting, Bundle
from shelfcast.forecasting.recursive import forecast_ahead
from shelfcast.forecasting.registry import CHALLENGER_SCHEMA, ModelRegistry
from shelfcast.forecasting.training import Holdout, NotEnoughData, train_and_save
from shelfcast.operators import marts
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.promotion import MIN_GAIN_PCT
from shelfcast.operators.quality import Check
from shelfcast.plans.build import build_from_stored, raw_lines
from shelfcast.plans.ingest import LINE_CACHE, read_through_cache
from shelfcast.plans.inputs import read_dated_sales
from shelfcast.session import run_concurrently, create_local_df
from shelfcast.sources.cache import read_cached_lines, read_first_available
from shelfcast.sources.exports import read_export
from shelfcast.sources.tables import table_path
from shelfcast.storage import files, revisions
from shelfcast.storage.progress import RunProgress
from shelfcast.storage.scratch import job_folder
from shelfcast.storage.warehouse import FCT_DAILY_SALES, RAW_TRANSACTIONS, Warehouse

logger = logging.getLogger(__name__)

STAGES = ("load", "build", "train", "gate")
MODEL_KEY = "daily-demand"

OUTCOME_SCHEMA = (
    "status string, raw_rows bigint, n_train bigint, n_test bigint, n_series bigint, "
    "baseline_mae double, mae double, improvement_pct double, promoted boolean, reason string"
)
FORECAST_SCHEMA = (
    "stock_code string, forecast_date date, horizon int, "
    "baseline double, prediction double, sale_chance double, units_if_sold double, "
    "champion_run_id bigint"
)


@dataclass(frozen=True)
class RetrainSettings:
    """Input, output and training settings for a retraining run.

    ``lines_path`` is an export of invoice lines; ``fallback_paths`` are tried in order if it
    cannot be read. Runs that share a ``cache_dir`` read the source only once. ``models_dir``
    holds the registry and one directory per run. Use a new ``run_id`` each week; reusing an ID
    resumes that run. ``checks`` are custom checks on the raw lines, staging or marts that can block
    the run like the standard ones. ``time_format`` is a Spark pattern for parsing timestamps.
    """

    lines_path: str
    warehouse_dir: str
    models_dir: str
    run_id: int = 1
    model_key: str = MODEL_KEY
    catalog_prefix: str | None = None
    top_n: int = TOP_PRODUCTS
    boosting: Boosting = FULL_FIT
    min_gain_pct: float = MIN_GAIN_PCT
    fallback_paths: tuple[str, ...] = ()
    cache_dir: str | None = None
    checks: tuple[Check, ...] = ()
    time_format: str | None = None
    keep_extra_columns: bool = False

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read lines from the cache if available, otherwise from the first readable export."""
        paths = (self.lines_path, *self.fallback_paths)
        readers = [
            partial(read_export, spark, path, self.time_format) for path in paths
        ]
        if self.cache_dir:
            return read_cached_lines(spark, self.cache_dir, readers, self.time_format)
        return read_first_available(readers)


@dataclass(frozen=True)
class RetrainOutcome:
    """Result of a run: 'blocked' by a check, 'too_small' to train, 'paused' or 'trained'."""

    status: str
    raw_rows: int
    reason: str
    promoted: bool = False
    n_train: int | None = None
    n_test: int | None = None
    n_series: int | None = None
    baseline_mae: float | None = None
    mae: float | None = None
    improvement_pct: float | None = None


class ModelRun:
    """Manage a run's saved challenger, stage checkpoints and registry under ``models_dir``."""

    def __init__(
        self, spark: SparkSession, models_dir: str, model_key: str, run_id: int
    ):
        self.spark = spark
        self.model_key = model_key
        self.run_id = run_id
        self.registry = ModelRegistry(spark, f"{models_dir}/registry")
        self.folder = f"{models_dir}/runs/{model_key}/{run_id}"
        self.model_path = f"{self.folder}/challenger"

    def progress(self, restart_at: str | None = None) -> RunProgress:
        """Return stage progress. Ignore ``restart_at`` once gated, as the model may be in use."""
        if restart_at and self.registry.has_decided(self.model_key, self.run_id):
            restart_at = None
        return RunProgress(self.spark, f"{self.folder}/stages", restart_at)

    def train(self, mart: DataFrame, boosting: Boosting) -> dict[str, Any]:
        """Train and save a challenger and return its report.

        If there is not enough data, return a ``refusal`` message and the train/test row counts.
        """
        try:
            return asdict(
                train_and_save(Holdout.of_series(mart), self.model_path, boosting)
            )
        except NotEnoughData as exc:
            return {"refusal": str(exc), "n_train": exc.n_train, "n_test": exc.n_test}

    def gate(
        self, report: dict[str, Any], min_gain_pct: float = MIN_GAIN_PCT
    ) -> dict[str, Any]:
        """Run the promotion gate on the saved challenger and return the decision."""
        challenger = {
            "model_key": self.model_key,
            "run_id": self.run_id,
            "mae": report["mae"],
            "report": json.dumps(report),
            "model_path": self.model_path,
        }
        challengers = create_local_df(self.spark, [challenger], CHALLENGER_SCHEMA)
        decision = self.registry.gate(challengers, min_gain_pct)
        return decision.select("promoted", "champion_mae", "reason").first().asDict()


def retrain(
    spark: SparkSession,
    settings: RetrainSettings,
    restart_at: str | None = None,
    stop_after: str | None = None,
) -> RetrainOutcome:
    """Run the pending stages, each reading the stored output of the previous stage.

    ``restart_at`` reruns a stage and all downstream stages, e.g. after fixing the data that
    blocked the run. A run that already has a promotion decision returns its recorded outcome.
    ``stop_after`` pauses the run, so that a scheduler can run each stage as a separate task.
    """
    if not {restart_at, stop_after} <= {None, *STAGES}:
        raise ValueError(f"the stages are {', '.join(STAGES)}")
    warehouse = Warehouse(spark, settings.warehouse_dir, settings.catalog_prefix)
    run = ModelRun(spark, settings.models_dir, settings.model_key, settings.run_id)
    progress = run.progress(restart_at)

    # Each stage records the revision it wrote, since another run may replace the tables.
    def load() -> dict[str, Any]:
        source = settings.read_lines(spark)
        metrics = Observation()
        lines = raw_lines(source, settings.time_format, settings.keep_extra_columns)
        warehouse.replace(
            RAW_TRANSACTIONS, lines.observe(metrics, F.count("*").alias("n_rows"))
        )
        return {
            "n_rows": metrics.get["n_rows"],
            "table": warehouse.revision(RAW_TRANSACTIONS),
        }

    def build(raw_path: str) -> dict[str, Any]:
        validation = build_from_stored(
            warehouse, raw_path, settings.top_n, settings.checks
        )
        fact_path = warehouse.revision(FCT_DAILY_SALES) if validation.passed else None
        return {"problems": validation.problems(), "table": fact_path}

    def train(fact_path: str) -> dict[str, Any]:
        return run.train(spark.read.parquet(fact_path), settings.boosting)

    load_result = progress.stage("load", load)
    raw_rows = load_result["n_rows"]
    paused = RetrainOutcome(
        "paused", raw_rows, f"The run was told to stop after {stop_after}."
    )
    if stop_after == "load":
        return paused

    build_result = progress.stage("build", lambda: build(load_result["table"]))
    if failures := build_result["problems"]:
        reason = (
            f"Quality checks failed, so nothing was trained: {'; '.join(failures)}."
        )
        return RetrainOutcome("blocked", raw_rows, reason)
    if stop_after == "build":
        return paused

    report = progress.stage("train", lambda: train(build_result["table"]))
    if "refusal" in report:
        return RetrainOutcome("too_small", raw_rows, f"There is {report['refusal']}.")
    if stop_after == "train":
        return paused

    decision = progress.stage("gate", lambda: run.gate(report, settings.min_gain_pct))
    return RetrainOutcome(
        "trained",
        raw_rows,
        decision["reason"],
        decision["promoted"],
        n_train=report["n_train"],
        n_test=report["n_test"],
        n_series=report["n_series"],
        baseline_mae=report["baseline_mae"],
        mae=report["mae"],
        improvement_pct=report["mae_improvement_pct"],
    )


def _resolve_run_id(spark: SparkSession, folder: str, run_id: int | None) -> int:
    """Return ``run_id``, defaulting to 1 for the first run in ``folder``.

    Later runs require an explicit ID, since reusing one returns that run's recorded outcome.
    """
    if run_id is not None:
        return run_id
    if files.glob_paths(spark, f"{folder}/models/runs") or files.glob_paths(
        spark, f"{folder}/intake"
    ):
        raise ValueError(
            f"{folder} holds a run; give a new run_id, or that run's to resume it"
        )
    return 1


def _run_retrain(
    spark: SparkSession,
    folder: str,
    lines_path: str,
    run_id: int,
    boosting: Boosting,
    checks: Mapping[int, Check] | None,
) -> DataFrame:
    paths = lines_path, f"{folder}/warehouse", f"{folder}/models"
    custom_checks = tuple(checks.values()) if checks else ()
    settings = RetrainSettings(*paths, run_id, boosting=boosting, checks=custom_checks)
    return create_local_df(spark, [asdict(retrain(spark, settings))], OUTCOME_SCHEMA)


def weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: int | None = None,
    boosting: Boosting = FULL_FIT,
    checks: Mapping[int, Check] | None = None,
) -> DataFrame:
    """Run the weekly pipeline on the cached history: load, build, validate, train and gate.

    ``run_id`` is required if ``out_dir`` already contains a run.
    """
    folder = job_folder(spark, out_dir)
    lines_path = table_path(data_dir, "invoice_lines")
    run_id = _resolve_run_id(spark, folder, run_id)
    return _run_retrain(spark, folder, lines_path, run_id, boosting, checks)


def retrain_from_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: int | None = None,
    boosting: Boosting = FULL_FIT,
    checks: Mapping[int, Check] | None = None,
) -> DataFrame:
    """Ingest the delivered files into a new cache, then run the weekly pipeline on it."""
    folder = job_folder(spark, out_dir)
    run_id = _resolve_run_id(spark, folder, run_id)
    ingest_dir = f"{folder}/intake/{run_id}"
    read_through_cache(spark, data_dir, ingest_dir)
    lines_path = revisions.current_path(spark, f"{ingest_dir}/{LINE_CACHE}")
    return _run_retrain(spark, folder, lines_path, run_id, boosting, checks)


def champion_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: int | None = None,
    boosting: Boosting = FULL_FIT,
    checks: Mapping[int, Check] | None = None,
) -> DataFrame:
    """Complete the weekly run, then write the champion's forecast for the next four weeks.

    The champion may come from an earlier run. The most recently built mart provides the history.
    ``prediction`` is the expected number of units: ``sale_chance`` times ``units_if_sold``.
    """
    folder = job_folder(spark, out_dir)
    weekly_retrain(
        spark, data_dir, folder, run_id=run_id, boosting=boosting, checks=checks
    )
    champion = ModelRegistry(spark, f"{folder}/models/registry").champion(MODEL_KEY)
    if champion is None:
        logger.warning("no run has been promoted, so there is no forecast")
        return create_local_df(spark, [], FORECAST_SCHEMA)
    mart = Warehouse(spark, f"{folder}/warehouse").read(FCT_DAILY_SALES)
    forecast = forecast_ahead(Bundle.load(spark, champion.model_path), mart).withColumn(
        "champion_run_id", F.lit(champion.run_id).cast("bigint")
    )
    return revisions.write_parquet(forecast, f"{folder}/champion_forecast")


def weekly_retrain_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: int = 3,
    boosting: Boosting = FULL_FIT,
) -> DataFrame:
    """Replay recent weekly runs, each using point-in-time sales and the champion at that time.

    Only the gate depends on earlier runs, so challengers are trained concurrently and then gated
    sequentially in a separate registry. Challengers already trained are reused after a restart.
    """
    models_dir = f"{job_folder(spark, out_dir)}/replayed_models"
    sales = read_dated_sales(spark, data_dir)
    (max_date,) = sales.agg(F.max("invoice_date")).first()
    cutoffs = [
        max_date and max_date - timedelta(weeks=offset)
        for offset in reversed(range(weeks))
    ]
    runs = [
        ModelRun(spark, models_dir, MODEL_KEY, run_no) for run_no in range(1, weeks + 1)
    ]

    def train(run: ModelRun, mart: DataFrame) -> dict[str, Any]:
        return run.progress().stage("train", partial(run.train, mart, boosting))

    reports = run_concurrently(
        spark,
        [
            partial(train, *pair)
            for pair in zip(runs, marts.marts_as_of(sales, cutoffs))
        ],
    )
    results = []
    for run, as_of, report in zip(runs, cutoffs, reports):
        if "refusal" in report:
            decision = {"promoted": False, "champion_mae": _last_promoted_mae(results)}
        else:
            decision = run.gate(report)
        results.append({"run_no": run.run_id, "as_of": as_of, **report, **decision})
    return create_local_df(
        spark,
        results,
        "run_no int, as_of date, n_train bigint, n_test bigint, "
        "baseline_mae double, mae double, champion_mae double, promoted boolean",
    )


def _last_promoted_mae(results: list[dict[str, Any]]) -> float | None:
    return next(
        (result["mae"] for result in reversed(results) if result["promoted"]), None
    )
