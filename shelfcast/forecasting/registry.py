"""Model registry that records every promotion decision and every promoted version."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ordering import first_per_group
from shelfcast.operators.promotion import MIN_GAIN_PCT, evaluate_challengers
from shelfcast.storage.changes import AppendTable

CHALLENGER_SCHEMA = (
    "model_key string, run_id bigint, mae double, report string, model_path string"
)
VERSION_SCHEMA = f"{CHALLENGER_SCHEMA}, version bigint"
DECISION_SCHEMA = (
    f"{VERSION_SCHEMA}, champion_mae double, gain_pct double, "
    "outcome string, promoted boolean, reason string"
)
RUN_KEY = ["model_key", "run_id"]


class ModelRegistry:
    """Registry backed by two append-only tables; a model's champion is its highest version.

    Decisions are written first, and the versions are then copied from the stored decisions. A run
    is therefore evaluated once, never against itself, and the next call recovers from a failure
    between the two writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._decisions = AppendTable(spark, f"{folder}/decisions", DECISION_SCHEMA)
        self._versions = AppendTable(spark, f"{folder}/versions", VERSION_SCHEMA)

    def decisions(self) -> DataFrame:
        """Return all recorded decisions, both promotions and rejections."""
        return self._decisions.read()

    def versions(self) -> DataFrame:
        """Return all champion versions, including superseded ones."""
        return self._versions.read()

    def champions(self) -> DataFrame:
        """Return the current champion of each model."""
        return first_per_group(self.versions(), ["model_key"], [F.desc("version")])

    def champion(self, model_key: str) -> Row | None:
        """Return a model's current champion, if it has one."""
        return self.champions().filter(F.col("model_key") == model_key).first()

    def has_decided(self, model_key: str, run_id: int) -> bool:
        """Return whether a promotion decision is recorded for this run."""
        matches_run = (F.col("model_key") == model_key) & (F.col("run_id") == run_id)
        return not self.decisions().filter(matches_run).isEmpty()

    def adopt(self, champions: DataFrame) -> None:
        """Import champions that predate the registry as version 0. Later calls are no-ops."""
        if 0 not in self._versions.changes():
            self._versions.write(
                champions.withColumns({"run_id": F.lit(None), "version": F.lit(0)}), 0
            )

    def gate(
        self, challengers: DataFrame, min_gain_pct: float = MIN_GAIN_PCT
    ) -> DataFrame:
        """Evaluate at most one challenger per model, promote the winners and return the decisions.

        A previously evaluated run keeps its decision. A promoted challenger without a saved model
        inherits the model path of the champion that it replaces.
        """
        self._publish_versions()
        pending = challengers.join(self.decisions(), RUN_KEY, "left_anti")
        if not self._decisions.changes() or not pending.isEmpty():
            self._decide(pending, min_gain_pct)
            self._publish_versions()
        return self.decisions().join(challengers, RUN_KEY, "left_semi")

    def _decide(self, challengers: DataFrame, min_gain_pct: float) -> None:
        champion_columns = F.col("version").alias("old_version"), F.col(
            "model_path"
        ).alias("old_path")
        decisions = evaluate_challengers(
            challengers, self.champions(), min_gain_pct, *champion_columns
        )
        promoted = F.col("promoted")
        self._decisions.write(
            decisions.withColumns(
                {
                    "mae": F.col("challenger_mae"),
                    "version": F.when(promoted, F.zeroifnull("old_version") + 1),
                    "model_path": F.coalesce(
                        "model_path", F.when(promoted, F.col("old_path"))
                    ),
                }
            ),
            self._decisions.next_change(),
        )

    def _publish_versions(self) -> None:
        published = self._versions.changes()
        for change in self._decisions.changes():
            if change not in published:
                promoted_runs = self._decisions.read_changes([change]).filter(
                    "promoted"
                )
                self._versions.write(promoted_runs, change)
