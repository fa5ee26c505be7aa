"""Mix sources to target weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation in between. The schedule's integral sets the source's share of
all words, and its shape sets when they are sampled. Each source's documents are shuffled with a
seed, and each is positioned where the source's cumulative word demand reaches its midpoint.

Only built-in functions are used. Each source is split into buckets (the ``slot`` column) that are
summed independently, so a source of any size is spread over all tasks. The sources are never
collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    WORD_PATTERN,
    bind_once,
    pack_columns,
    checkpoint_and_cleanup,
    shuffle_partitions,
    text_or_empty,
    unpack_columns,
)
from shelfcast.operators.ordering import RANGE_COLUMN, SortedRanges, running_sum

Schedule = Sequence[float]

DRAW_RANGE = 2**62
SLOTS_PER_PARTITION = 4

# Sum weights as decimals so that the result does not depend on task order.
EXACT_DECIMAL_TYPE = "decimal(28,12)"


def round_robin_schedules(schedules: Sequence[Schedule]) -> Column:
    """Assign schedules to sources round-robin, in code point order with the null source last."""
    index = (F.col("source_rank") - 1) % len(schedules)
    return F.get(F.array(*map(_schedule_literal, schedules)), index.cast("int"))


def schedules_by_source(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0,)
) -> Column:
    """Assign schedules by source name. Unlisted sources are excluded unless given a ``default``."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), _schedule_literal(weights))
        for source, weights in schedules.items()
    ]
    return F.coalesce(*cases, _schedule_literal(default))


def plan_mix(
    docs: DataFrame,
    schedule: Column,
    *,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how often, and at which points in training, each document is sampled.

    ``schedule`` comes from ``round_robin_schedules`` or ``schedules_by_source``. A total of
    ``budget`` times the corpus word count is allocated to the sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed. Adds the columns:

    - ``size`` and ``source_size``: the word counts of the document and its source;
    - ``target``: the source's target word count, which the mix meets to within half a document;
    - ``taken``: the document's word count in the mix, including repeats. It is never truncated;
    - ``positions``: the training position, between 0 and 1, of each occurrence.

    Null or blank text has size 0 and is never sampled. Null is treated as a regular source. Ids only
    seed the random order, so they may be null or duplicated. Duplicate rows are separate documents.
    The result depends on the rows and the seed, not on row order or partitioning. Existing columns
    with the names above are overwritten. Empty input returns an empty DataFrame.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    text = text_or_empty(text_col)
    source = F.col(source_col).cast("string")
    bucket_bits = (SLOTS_PER_PARTITION * shuffle_partitions(docs)).bit_length()
    bucketed = pack_columns(
        docs,
        source_key=F.coalesce(F.concat(F.lit("0"), source), F.lit("1")),
        size=F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"),
        draw=F.pmod(F.xxhash64(F.lit(seed), id_col, text), DRAW_RANGE),
        tie=F.col(id_col),
    ).withColumn(
        "slot", F.shiftright("draw", DRAW_RANGE.bit_length() - 1 - bucket_bits)
    )

    bucket_sizes = checkpoint_and_cleanup(
        bucketed.groupBy("source_key", "slot").agg(F.sum("size").alias("slot_size"))
    )
    sources = _with_targets(
        _weighted_sources(bucket_sizes, schedule), budget, max_epochs
    )
    source_window = Window.partitionBy("source_key").orderBy("slot")
    offset = F.sum("slot_size").over(source_window) - F.col("slot_size")
    offsets = bucket_sizes.withColumn("offset", offset)

    bucket_window = (
        Window.partitionBy("source_key", "slot")
        .orderBy("draw", "tie", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plan = bucketed.join(
        checkpoint_and_cleanup(offsets.join(sources, "source_key")),
        ["source_key", "slot"],
    )
    plan = plan.withColumn(
        "middle",
        F.col("offset") + F.sum("size").over(bucket_window) - F.col("size") / 2,
    ).withColumn("positions", _training_positions(math.ceil(max_epochs)))
    plan = plan.withColumn("taken", F.col("size") * F.size("positions"))
    return unpack_columns(plan, "size", "source_size", "target", "taken", "positions")


def expand_in_training_order(plan: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Explode a ``plan_mix`` result into one row per occurrence, range-sorted by ``position``."""
    samples = pack_columns(plan, tie=F.col(id_col), positions=F.col("positions"))
    samples = samples.withColumn("position", F.explode("positions"))
    return unpack_columns(samples.orderBy("position", "tie"), "position")


def _schedule_literal(weights: Schedule) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(f"a schedule needs finite weights of 0 or more, not {weights}")
    knots = [*weights] if len(weights) > 1 else [*weights] * 2
    return F.array(*[F.lit(float(weight)) for weight in knots])


def _cumulative_areas(schedule: Column) -> Column:
    """Integrate a schedule up to each knot, using the trapezoidal rule with unit spacing."""

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum - (schedule[0] + weight) / 2

    return F.transform(schedule, integrate_to_knot)


def _range_partition(df: DataFrame, *sort_cols: str) -> SortedRanges:
    partitioned = df.repartitionByRange(*sort_cols).withColumn(
        RANGE_COLUMN, F.spark_partition_id()
    )
    return SortedRanges(
        checkpoint_and_cleanup(partitioned), sort_cols, (), shuffle_partitions(df)
    )


def _weighted_sources(bucket_sizes: DataFrame, schedule: Column) -> DataFrame:
    """Return each source's size, schedule and weight (the integral of its schedule)."""
    source_sizes = bucket_sizes.groupBy("source_key").agg(
        F.sum("slot_size").alias("source_size")
    )
    key = F.col("source_key")
    return (
        _range_partition(source_sizes, "source_key")
        .accumulate({"source_rank": running_sum(F.lit(1))})
        .withColumn("source", F.when(key != "1", F.substr(key, F.lit(2))))
        .withColumn("schedule", schedule)
        .withColumn("areas", _cumulative_areas(F.col("schedule")))
        .withColumn(
            "weight",
            (F.element_at("areas", -1) / (F.size("areas") - 1)).cast(
                EXACT_DECIMAL_TYPE
            ),
        )
        .drop("source", "source_rank")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the source's weight times a common scale factor, limited by its epoch cap.

    This is a water-filling allocation: sources reach their caps in order of size-to-weight ratio.
    Assuming the first k are capped gives a lower bound on the scale factor, which is exact for the
    correct k. The maximum over all k is therefore exact, and no iterative redistribution is needed.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    ranges = _range_partition(
        sources.withColumn("fills_at", F.try_divide(size, weight.cast("double"))),
        "fills_at",
        "source_key",
    )
    total_words, total_weight = ranges.rows.agg(F.sum(size), F.sum(weight)).first()
    active_sources = ranges.transform(lambda df: df.filter(weight > 0)).accumulate(
        {"full_words": running_sum(size), "full_weight": running_sum(weight)},
        inclusive=False,
    )
    remaining_words = float(budget) * (total_words or 0) - F.zeroifnull(
        "full_words"
    ) * float(max_epochs)
    remaining_weight = (F.lit(total_weight or 0) - F.zeroifnull("full_weight")).cast(
        "double"
    )
    scale = (
        active_sources.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(weight.cast("double") * scale, size * float(max_epochs))
    return ranges.rows.select(
        "source_key", size, "schedule", "areas", target.alias("target")
    )


def _training_positions(n_epochs: int) -> Column:
    """Return the positions where source demand reaches a document's midpoint, once per epoch."""
    target = F.col("target")
    midpoints = F.array(
        *[F.col("middle") + epoch * F.col("source_size") for epoch in range(n_epochs)]
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint <= target) & (F.col("size") > 0)
    )
    target_areas = F.transform(
        sampled, lambda midpoint: midpoint / target * F.element_at("areas", -1)
    )
    return F.transform(target_areas, _invert_cumulative_area)


def _invert_cumulative_area(area: Column) -> Column:
    """Return the training position at which the schedule's integral reaches ``area``."""
    areas = F.col("areas")
    schedule = F.col("schedule")

    def solve_in_segment(knot: Column) -> Column:
        start = F.get(schedule, knot)
        end = F.get(schedule, knot + 1)
        remaining_area = area - F.get(areas, knot)
        interpolated_weight = F.sqrt(
            F.greatest(start * start + 2 * (end - start) * remaining_area, F.lit(0.0))
        )
        fraction = F.zeroifnull(
            F.try_divide(2 * remaining_area, start + interpolated_weight)
        )
        return (knot + F.least(fraction, F.lit(1.0))) / (F.size(areas) - 1)

    return bind_once(
        F.size(F.filter(areas, lambda knot_area: knot_area < area)) - 1,
        solve_in_segment,
    )
