"""Incrementally update each model's champion as training reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import null_as_false
from shelfcast.operators import succession
from shelfcast.operators.broadcasts import semi_join_keys
from shelfcast.operators.promotion import MIN_GAIN_PCT
from shelfcast.session import run_concurrently
from shelfcast.sources.balance import repartition_documents
from shelfcast.sources.reports import parse_runs
from shelfcast.sources.tables import stack
from shelfcast.storage.changes import AppendTable, KeyedTable
from shelfcast.storage.scratch import materialize


class ChampionTable:
    """Each model's champion after applying the promotion gate to its runs in ``run_id`` order.

    New runs normally continue from the stored champion. If one arrives after a run with a higher
    id, only that model is replayed from its initial champion, so arrival order has no effect.
    """

    def __init__(
        self, champions: DataFrame, folder: str, min_gain_pct: float = MIN_GAIN_PCT
    ):
        spark = champions.sparkSession
        self.min_gain_pct = min_gain_pct
        self.rows = KeyedTable(
            spark,
            f"{folder}/champions",
            "model_key string, run_id bigint, mae double, "
            "n_runs bigint, n_promotions bigint, last_run_id bigint",
            ["model_key"],
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/unusable_reports",
            "run_id bigint, model_key string, report string, model_path string",
        )
        self._runs = AppendTable(
            spark, f"{folder}/runs", "run_id bigint, model_key string, mae double"
        )
        if not self.rows.changes():
            null_ids = dict.fromkeys(("run_id", "last_run_id"), F.lit(None))
            zero_counts = dict.fromkeys(("n_runs", "n_promotions"), F.lit(0))
            self.rows.upsert(champions.withColumns(null_ids | zero_counts), 0)

    def apply(self, reports: DataFrame, change: int) -> None:
        """Ingest reports, ignoring any previously seen ``run_id``. Change numbers start at 1."""
        parsed = parse_runs(repartition_documents(reports, "run_id"))
        runs = materialize(parsed.select(*reports.columns, "usable", "mae").distinct())
        invalid_runs = runs.filter(~F.col("usable")).select(*reports.columns)
        valid_runs = runs.filter("usable").select("run_id", "model_key", "mae")
        _, new_runs = run_concurrently(
            reports.sparkSession,
            [
                lambda: _write_new_runs(self.quarantine, invalid_runs, change),
                lambda: _write_new_runs(self._runs, valid_runs, change),
            ],
        )

        first_new_ids = new_runs.groupBy("model_key").agg(
            F.min("run_id").alias("first_new_id")
        )
        current_champions = materialize(
            self.rows.lookup(first_new_ids.select("model_key"), before=change)
            .join(first_new_ids, "model_key")
            .withColumn(
                "late", null_as_false(F.col("first_new_id") < F.col("last_run_id"))
            )
        )
        initial_state = current_champions.filter(~F.col("late"))
        pending_runs = new_runs
        replay_keys = current_champions.filter("late").select("model_key")
        if not replay_keys.isEmpty():
            initial_state = materialize(
                stack(initial_state, self.rows.lookup(replay_keys, before=1))
            )
            pending_runs = stack(
                pending_runs,
                semi_join_keys(self._runs.read(before=change), replay_keys),
            )
        self.rows.upsert(self._advance(initial_state, pending_runs), change)

    def _advance(self, initial_state: DataFrame, pending_runs: DataFrame) -> DataFrame:
        ordered_runs = succession.order_usable_runs(
            pending_runs, initial_state, succession.FILING_ORDER
        )
        final_state = succession.final_champions(ordered_runs, [self.min_gain_pct])
        return (
            final_state.alias("end")
            .join(initial_state.alias("start"), "model_key", "left")
            .select(
                "model_key",
                F.coalesce("end.run_id", "start.run_id").alias("run_id"),
                "end.mae",
                *[
                    (F.col(f"end.{name}") + F.zeroifnull(f"start.{name}")).alias(name)
                    for name in ("n_runs", "n_promotions")
                ],
                "end.last_run_id",
            )
        )


def _write_new_runs(table: AppendTable, runs: DataFrame, change: int) -> DataFrame:
    if table.changes(before=change):
        existing_runs = semi_join_keys(table.read(before=change), runs.select("run_id"))
        runs = runs.join(existing_runs, "run_id", "left_anti")
    return table.write(runs, change)
