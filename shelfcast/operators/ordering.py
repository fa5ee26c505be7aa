"""Ranks and running aggregates over groups too large for a single task.

A standard window sends an entire group to one task. This module instead range-partitions the
rows into ranges of roughly equal size. The window is evaluated within each range and then
combined with a one-row summary of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.storage.scratch import materialize

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged across ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class SortedRanges:
    """A DataFrame range-partitioned by ``(*groups, *order)``.

    Group columns must not be null, and ``order`` must be unique within each group.
    """

    rows: DataFrame
    order: Sequence[Column | str]
    groups: Sequence[str]
    n_ranges: int

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
    ) -> "SortedRanges":
        """Range-partition ``df``, materializing it so the sampled bounds stay fixed across reads."""
        partitioned = df.repartitionByRange(*groups, *order).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
        materialized = materialize(partitioned)
        return cls(materialized, order, groups, materialized.rdd.getNumPartitions())

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "SortedRanges":
        """Apply a transformation that adds columns or filters rows, preserving the ranges."""
        return replace(self, rows=step(self.rows))

    def within_range(self, *subgroups: str) -> WindowSpec:
        """Return an ordered window partitioned by group, range and any ``subgroups``."""
        return Window.partitionBy(*self.groups, RANGE_COLUMN, *subgroups).orderBy(
            *self.order
        )

    def accumulate(
        self, aggregates: Mapping[str, RunningAggregate], *, inclusive: bool = True
    ) -> DataFrame:
        """Add running aggregates per group, including the current row if ``inclusive``."""
        range_window = self.within_range().rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        partials = self.rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(range_window)
                for name, spec in aggregates.items()
            }
        )
        if self.n_ranges <= 1:
            return partials.drop(RANGE_COLUMN)
        # At most one group spans each range boundary, so this has fewer than n_ranges rows.
        prefix_totals = F.broadcast(self._carried_in(aggregates))
        combined = {
            name: spec.combine(F.col("_carried")[name], F.col(name))
            for name, spec in aggregates.items()
        }
        return (
            partials.join(prefix_totals, [*self.groups, RANGE_COLUMN], "left")
            .withColumns(combined)
            .drop(RANGE_COLUMN, "_carried")
        )

    def _carried_in(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Aggregate a group's preceding ranges for each of its ranges after the first."""
        summaries = self.rows.groupBy(*self.groups, RANGE_COLUMN).agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        preceding_window = (
            Window.partitionBy(*self.groups)
            .orderBy(RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_exprs = [
            spec.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, spec in aggregates.items()
        ]
        return (
            summaries.withColumns(
                {
                    "_carried": F.struct(*prefix_exprs),
                    "_continues": F.count("*").over(preceding_window) > 0,
                }
            )
            .filter("_continues")
            .select(*self.groups, RANGE_COLUMN, "_carried")
        )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, or globally if there are no groups."""
    return SortedRanges.of(df, order, groups).accumulate(
        {output_col: running_sum(F.lit(1))}
    )


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark pushes limits of up to 1,000 below the shuffle, so each task emits at most ``n`` rows
    per group, even for a very large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, groups, order, 1, "_rank").drop("_rank")
