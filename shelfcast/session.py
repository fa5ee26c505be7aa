"""SparkSession configuration and helper utilities."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Job concurrency scales with the core count, within bounds that a single scheduler handles well.
MIN_CONCURRENT_JOBS, MAX_CONCURRENT_JOBS = 8, 128

# These settings only affect performance and cleanup, not job results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for local mode, where inputs are small and many short jobs dominate the runtime.
LOCAL_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.broadcast.blockSize": "512k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("shelfcast").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map=dict(overrides or {})).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without running a task.

    Columns missing from a row are set to null.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(struct))
    if table.num_rows == 0:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(table, struct)


def max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of independent Spark actions to run concurrently."""
    return min(
        max(spark.sparkContext.defaultParallelism, MIN_CONCURRENT_JOBS),
        MAX_CONCURRENT_JOBS,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_concurrent_jobs(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def iter_row_batches(df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield batches on the driver, for rows that each trigger their own Spark work (e.g. rules)."""
    rows = df.toLocalIterator()
    while batch := list(islice(rows, batch_size)):
        yield batch
