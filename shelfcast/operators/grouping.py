"""Aggregations over high-cardinality keys with bounded memory per task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Number of hash buckets. An empty bucket implies at most about a million distinct keys.
N_SLOTS = 2**16
BUCKET_COLUMN = "_slot"


def aggregate_by(rows: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Compute ``groupBy(*keys).agg(*agg_exprs)``, using an extra counting pass to size the shuffle.

    Map-side aggregation holds every key of an input split, which can be many millions for a
    well-compressed split. High-cardinality input is therefore repartitioned by row count first.
    Low-cardinality input and hot keys are still aggregated before the shuffle.
    """
    bucketed = rows.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*keys), N_SLOTS))
    is_skewed = F.col("count") > ROWS_PER_TASK
    n_used_buckets, n_unskewed_rows, skewed_buckets = (
        bucketed.groupBy(BUCKET_COLUMN)
        .count()
        .agg(
            F.count("*"),
            F.sum(F.when(~is_skewed, F.col("count"))),
            F.collect_list(F.when(is_skewed, F.col(BUCKET_COLUMN))),
        )
        .first()
    )
    if n_used_buckets < N_SLOTS or not n_unskewed_rows:
        return rows.groupBy(*keys).agg(*agg_exprs)

    n_tasks = max(
        1 + n_unskewed_rows // ROWS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    in_skewed_bucket = F.col(BUCKET_COLUMN).isin(skewed_buckets)
    repartitioned = bucketed.filter(~in_skewed_bucket).repartition(
        n_tasks, BUCKET_COLUMN
    )
    result = (
        repartitioned.groupBy(BUCKET_COLUMN, *keys).agg(*agg_exprs).drop(BUCKET_COLUMN)
    )
    return (
        result.union(bucketed.filter(in_skewed_bucket).groupBy(*keys).agg(*agg_exprs))
        if skewed_buckets
        else result
    )


def aggregate_by_partition(
    rows: DataFrame,
    partition_expr: Column,
    row_counts: Mapping[int, int],
    keys: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate like ``aggregate_by``, with one output partition per task so it can write one file.

    ``partition_expr`` must be determined by the keys. ``row_counts`` gives the approximate size of
    each output partition and only affects how many tasks process it.
    """
    if not row_counts:
        return rows.groupBy(*keys).agg(*agg_exprs)
    task_counts = [1 + row_count // ROWS_PER_TASK for row_count in row_counts.values()]
    bucket_offset, n_buckets = (
        F.try_element_at(
            F.map_from_arrays(F.lit(list(row_counts)), F.lit(values)), partition_expr
        )
        for values in ([0, *accumulate(task_counts[:-1])], task_counts)
    )
    bucketed = rows.withColumn(
        BUCKET_COLUMN,
        (bucket_offset + F.pmod(F.xxhash64(*keys), n_buckets)).cast("int"),
    )
    return (
        bucketed.repartitionById(sum(task_counts), BUCKET_COLUMN)
        .groupBy(BUCKET_COLUMN, *keys)
        .agg(*agg_exprs)
        .drop(BUCKET_COLUMN)
    )
