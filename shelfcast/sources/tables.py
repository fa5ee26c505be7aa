"""Read input tables from a data directory. Each is a file or directory named ``<name>.parquet``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.balance import repartition_documents


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table without applying any transformations."""
    return spark.read.parquet(table_path(data_dir, name))


def read_file_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of delivered files, partitioned for parallel parsing."""
    return repartition_documents(read_table(spark, data_dir, name))


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
