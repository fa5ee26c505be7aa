"""Replay each model's runs through the promotion gate, where each promotion sets the MAE to beat.

The replay is inherently sequential, but most runs can be pruned. A run that is worse than an
earlier one cannot be promoted: the earlier run faced a target that was no stricter, and either
became champion or was rejected. A parallel running minimum therefore keeps only the runs that
match or improve on the best MAE so far. These are summarised in blocks, also in parallel, and only
blocks that may cross the promotion threshold are expanded. The blocks are then scanned as a sorted
stream, holding only the current champion in memory.

A champion with an MAE of zero or less can be replaced by a worse run, so the running minimum resets
after such a run. However, a zero MAE also leaves the MAE to beat at zero regardless of earlier
runs. The runs between two zeros therefore form an independent segment (the ``stretch`` column)
that a separate task can scan.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators import gate_walk
from shelfcast.operators.ordering import RANGE_COLUMN, SortedRanges, running_max
from shelfcast.operators.promotion import MIN_GAIN_PCT, with_promotion_decision
from shelfcast.storage.scratch import materialize

TRAINING_ORDER = ("trained_at", "run_id")
FILING_ORDER = ("run_id",)
SWEEP_THRESHOLDS = (0, 1, 2, 5, 10)

STEPS_PER_BLOCK = 128
# Up to this size, shuffling a whole block is as cheap as summarising it.
SMALL_BLOCK_STEPS = 32

PROMOTED_STEPS_SCHEMA = (
    "block_id bigint, min_gain_pct double, first_step int, n_promoted_steps int, "
    "version_before bigint"
)


def order_usable_runs(
    runs: DataFrame, champions: DataFrame, sort_cols: Sequence[str]
) -> SortedRanges:
    """Deduplicate and sort usable runs, adding each model's ``starting_mae`` where available.

    Models whose champion has a null MAE are excluded, since no run can be compared with it.
    """
    initial_champions = champions.select(
        "model_key",
        F.col("mae").alias("starting_mae"),
        F.isnull("mae").alias("unreadable"),
    )
    eligible_runs = (
        runs.select("model_key", "mae", *sort_cols)
        .distinct()
        .join(initial_champions, "model_key", "left")
        .where(~F.col("unreadable").eqNullSafe(True))
        .drop("unreadable")
    )
    return SortedRanges.of(eligible_runs, sort_cols, ["model_key"])


def running_best_runs(sorted_runs: SortedRanges) -> DataFrame:
    """Keep the runs that match or improve on the running minimum MAE in their range partition."""
    mae = F.col("mae")
    window = sorted_runs.within_range()
    preceding_window = sorted_runs.within_range("era").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sorted_runs.rows.withColumn("repeats", mae.eqNullSafe(F.lag(mae).over(window)))
        .withColumn("era", F.count_if((mae <= 0) & ~F.col("repeats")).over(window))
        .withColumn("record", F.min(F.when(mae > 0, mae)).over(preceding_window))
        .where(F.isnull("record") | (mae <= F.col("record")))
    )


def promotion_candidates(sorted_runs: SortedRanges, condense: bool = True) -> DataFrame:
    """Group the running-best runs into steps, each covering ``n_runs`` from ``first`` to ``last``.

    ``condense`` merges ties into one step and separates independent segments. This preserves all
    counts and the final champion, but not each run's version when the threshold is zero.
    """
    sort_key = F.struct(*sorted_runs.order)
    is_zero = F.col("mae") == 0
    window = sorted_runs.within_range()
    preceding_zeros, cumulative_zeros, total_zeros = (
        F.count_if(is_zero).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (-1, 0, Window.unboundedFollowing)
    )
    is_independent = (
        F.lit(condense) & (preceding_zeros > 0) & (cumulative_zeros < total_zeros)
    )
    step_keys = ("starting_mae", "mae", "era", *([] if condense else ["run_id"]))
    return (
        running_best_runs(sorted_runs)
        .withColumn("stretch", F.when(is_independent, F.col(RANGE_COLUMN)))
        .withColumn("starting_mae", F.nvl2("stretch", F.lit(0.0), "starting_mae"))
        .groupBy("model_key", RANGE_COLUMN, "stretch", *step_keys)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("n_runs"),
        )
    )


def build_non_increasing_blocks(candidates: DataFrame) -> DataFrame:
    """Materialize candidates as blocks of ``steps`` with non-increasing MAE, plus block stats."""
    partition_cols = [
        "model_key",
        RANGE_COLUMN,
        "stretch",
        "starting_mae",
        "era",
        "is_positive",
    ]
    window = Window.partitionBy(*partition_cols).orderBy("first")
    mae = F.col("mae")
    run_ids = [
        F.col(f"{bound}.run_id").alias(f"{bound}_id") for bound in ("first", "last")
    ]
    step = F.struct("runs_before", "n_runs", mae, *run_ids)
    return materialize(
        candidates.withColumn("is_positive", mae > 0)
        .withColumns(
            {
                "block_no": F.floor(
                    (F.row_number().over(window) - 1) / STEPS_PER_BLOCK
                ),
                "runs_before": F.sum("n_runs").over(window) - F.col("n_runs"),
                "gap": F.zeroifnull(F.lag(mae).over(window) - mae),
            }
        )
        .groupBy(*partition_cols, "block_no")
        .agg(
            F.min("first").alias("first"),
            F.max(mae).alias("highest"),
            F.min(mae).alias("lowest"),
            F.max("gap").alias("widest_gap"),
            F.count("*").alias("n_steps"),
            F.sum("n_runs").alias("n_runs"),
            F.sort_array(F.collect_list(step)).alias("steps"),
        )
        .withColumn("block_id", F.monotonically_increasing_id())
    )


def prune_block_steps(blocks: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Set ``steps`` to null for large blocks that can be evaluated from their summary alone."""
    is_small = F.col("n_steps") <= SMALL_BLOCK_STEPS
    if blocks.where(~is_small).isEmpty():
        return blocks
    ids_to_expand = _map_ordered_blocks(
        blocks.drop("steps"), gate_walk.blocks_to_open, thresholds, "block_id bigint"
    )
    flagged = blocks.join(
        ids_to_expand.withColumn("is_opened", F.lit(True)), "block_id", "left"
    )
    steps = F.when(is_small | F.col("is_opened"), F.col("steps"))
    return flagged.withColumn("steps", steps).drop("is_opened")


def find_promotions(candidates: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return the candidates promoted at each threshold, with the resulting model ``version``."""
    if not all(0 <= threshold <= 100 for threshold in thresholds):
        raise ValueError("a promotion threshold must lie between 0 and 100 percent")
    blocks = build_non_increasing_blocks(candidates)
    pruned = prune_block_steps(blocks, thresholds)
    promoted_slices = _map_ordered_blocks(
        pruned, gate_walk.walk, thresholds, PROMOTED_STEPS_SCHEMA
    )
    promoted = F.slice("steps", F.col("first_step") + 1, F.col("n_promoted_steps"))
    runs_skipped = F.get("steps", F.col("first_step"))["runs_before"].alias(
        "runs_skipped"
    )
    steps = promoted_slices.join(blocks, "block_id").select(
        "model_key",
        "stretch",
        "min_gain_pct",
        "version_before",
        runs_skipped,
        F.inline(promoted),
    )
    # Tied runs have zero gain, so they are only promoted when the threshold is zero.
    promote_ties = F.col("min_gain_pct") == 0
    n_promoted = F.when(promote_ties, F.col("n_runs")).otherwise(1)
    previous_version = (
        F.col("version_before") + F.col("runs_before") - F.col("runs_skipped")
    )
    return steps.select(
        "model_key",
        "stretch",
        "min_gain_pct",
        n_promoted.alias("n_promoted"),
        (previous_version + n_promoted).alias("version"),
        F.when(promote_ties, F.col("last_id"))
        .otherwise(F.col("first_id"))
        .alias("run_id"),
        "mae",
    )


def _map_ordered_blocks(
    blocks: DataFrame, step: Callable, thresholds: Sequence[float], ddl: str
) -> DataFrame:
    """Stream each model and segment's sorted blocks through ``step``, a ``gate_walk`` function."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = step(batches, thresholds)
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    keys = ["model_key", "stretch"]
    sorted_blocks = blocks.repartition(*keys).sortWithinPartitions(*keys, "first")
    return sorted_blocks.mapInArrow(process_partition, schema)


def replay_promotions(
    runs: DataFrame, champions: DataFrame, min_gain_pct: float = MIN_GAIN_PCT
) -> DataFrame:
    """Replay runs in training order, returning each one's champion MAE, decision and version."""
    sorted_runs = order_usable_runs(runs, champions, TRAINING_ORDER)
    candidates = promotion_candidates(sorted_runs, condense=min_gain_pct > 0)
    promotions = find_promotions(candidates, [min_gain_pct]).select(
        "run_id", F.struct("version", "mae").alias("crown")
    )
    joined = sorted_runs.transform(
        lambda df: materialize(df.join(promotions, "run_id", "left"))
    )
    comparisons = joined.accumulate(
        {"reigning": running_max(F.col("crown"))}, inclusive=False
    ).select(
        "run_id",
        "model_key",
        F.col("mae").alias("challenger_mae"),
        F.coalesce("reigning.mae", "starting_mae").alias("champion_mae"),
        F.coalesce("crown.version", "reigning.version", F.lit(0)).alias("version"),
    )
    return with_promotion_decision(comparisons, min_gain_pct).select(
        "run_id",
        "model_key",
        "challenger_mae",
        "champion_mae",
        "gain_pct",
        "promoted",
        "version",
    )


def final_champions(
    sorted_runs: SortedRanges, thresholds: Sequence[float]
) -> DataFrame:
    """Return the final champion for each model and threshold.

    ``run_id`` is null if the initial champion was never replaced. The result also includes each
    model's run and promotion counts, ``best_mae`` and ``last_run_id``.
    """
    # An independent segment is always followed by a zero-MAE run, so it never contains the
    # final champion.
    version = F.when(F.isnull("stretch"), F.col("version"))
    last_promotions = (
        find_promotions(promotion_candidates(sorted_runs), thresholds)
        .groupBy("model_key", "min_gain_pct")
        .agg(
            F.sum("n_promoted").alias("n_promotions"),
            F.max_by("run_id", version).alias("run_id"),
            F.max_by("mae", version).alias("promoted_mae"),
        )
    )
    model_stats = sorted_runs.rows.groupBy("model_key", "starting_mae").agg(
        F.count("*").alias("n_runs"),
        F.min("mae").alias("best_mae"),
        F.max("run_id").alias("last_run_id"),
    )
    return (
        model_stats.withColumn(
            "min_gain_pct", F.explode(F.lit([float(pct) for pct in thresholds]))
        )
        .join(last_promotions, ["model_key", "min_gain_pct"], "left")
        .select(
            "model_key",
            "min_gain_pct",
            "run_id",
            F.coalesce("promoted_mae", "starting_mae").alias("mae"),
            "n_runs",
            F.zeroifnull("n_promotions").alias("n_promotions"),
            "best_mae",
            "last_run_id",
        )
    )
