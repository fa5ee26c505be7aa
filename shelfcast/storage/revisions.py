"""Versioned writes that replace output safely without overwriting it.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses
the data. Here each write goes to a new subdirectory (``revision=1``, ``revision=2`` and so on),
and readers use the latest committed one. Nothing is ever deleted: an external process can expire
older revisions once no query reads them.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelfcast.storage import files

SUCCESS_MARKER = "_SUCCESS"


def parse_folder_number(path: str, key: str) -> int:
    """Parse the number from the path's last ``<key>=<number>`` segment."""
    return int(path.rpartition(f"/{key}=")[2].partition("/")[0])


def parse_change_range(path: str) -> range:
    """Parse the ID range of a ``change=<n>`` or ``changes=<first>-<last>`` path or its revision."""
    match = re.search(r"/changes?=(\d+)(?:-(\d+))?(?:/revision=\d+)?$", path)
    return range(int(match[1]), int(match[2] or match[1]) + 1) if match else range(0)


def list_complete(spark: SparkSession, dir_pattern: str) -> list[str]:
    """List the committed revisions under a directory or glob pattern, in ascending order."""
    markers = files.glob_paths(spark, f"{dir_pattern}/revision=*/{SUCCESS_MARKER}")
    revision_dirs = [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]
    return sorted(revision_dirs, key=lambda path: parse_folder_number(path, "revision"))


def current_path(spark: SparkSession, directory: str) -> str:
    """Return the path of the latest committed revision."""
    revision_dirs = list_complete(spark, directory)
    if not revision_dirs:
        raise FileNotFoundError(f"nothing has been stored in full in {directory}")
    return revision_dirs[-1]


def next_path(spark: SparkSession, directory: str) -> str:
    """Return the path for the next revision. IDs of incomplete writes are not reused."""
    used_ids = [
        parse_folder_number(path, "revision")
        for path in files.glob_paths(spark, f"{directory}/revision=*")
    ]
    return f"{directory}/revision={max(used_ids, default=0) + 1}"


def mark_complete(spark: SparkSession, revision_dir: str) -> None:
    """Commit a revision by adding its success marker. Spark's writers usually add it themselves."""
    marker = f"{revision_dir}/{SUCCESS_MARKER}"
    if not files.is_file(spark, marker):
        files.write_text(spark, marker, "")


def write_parquet(df: DataFrame, directory: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new revision and return the stored rows."""
    spark = df.sparkSession
    revision_dir = next_path(spark, directory)
    df.write.partitionBy(*partition_by).parquet(revision_dir)
    mark_complete(spark, revision_dir)
    return spark.read.schema(df.schema).parquet(revision_dir)


def read_parquet(spark: SparkSession, directory: str) -> DataFrame:
    """Read the latest committed revision."""
    return spark.read.parquet(current_path(spark, directory))


def find_superseded(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield the paths of replaced revisions and of changes superseded by compaction."""
    latest_id = max(
        (
            parse_folder_number(path, "revision")
            for path in list_complete(spark, directory)
        ),
        default=0,
    )
    compacted_ranges = {
        parse_change_range(path)
        for path in list_complete(spark, f"{directory}/changes=*")
    }
    for subdir in files.list_subfolders(spark, directory):
        id_range = parse_change_range(subdir)
        if subdir.rpartition("/")[2].startswith("revision="):
            if parse_folder_number(subdir, "revision") < latest_id:
                yield subdir
        elif id_range and any(
            id_range[0] in r and id_range[-1] in r
            for r in compacted_ranges - {id_range}
        ):
            yield subdir
        else:
            yield from find_superseded(spark, subdir)
