"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def listed_paths(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` in a ``path`` column. The list never leaves the JVM."""
    spark = df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_ds = spark._jsparkSession.createDataset(
        to_scala_seq(df._jdf.inputFiles()), string_encoder
    )
    decoded_path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(paths_ds.toDF(), spark).select(
        F.regexp_replace(decoded_path, r"^(\w+):///", "$1:/").alias("path")
    )


def list_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of a directory's immediate subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path)
    return [status.getPath().toString() for status in statuses if status.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON object to a file."""
    write_text(spark, path, json.dumps(document, indent=2))


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by ``write_json``. Return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
