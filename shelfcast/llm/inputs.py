"""Read corpus tables from a data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import read_table
from shelfcast.storage import files

SMALL_TABLE_BYTES = 64 * 1024**2
MIN_TASK_BYTES = 256 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table, repartitioning it if needed for compute-heavy processing."""
    return repartition_small_table(read_table(spark, data_dir, table_name))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use the available cores."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(paths) > parallelism:
        return df
    n_bytes = sum(files.total_bytes(spark, unquote(path)) for path in paths)
    n_partitions = min(parallelism, n_bytes // MIN_TASK_BYTES)
    if len(paths) >= n_partitions or n_bytes > SMALL_TABLE_BYTES:
        return df
    return df.repartition(n_partitions)
