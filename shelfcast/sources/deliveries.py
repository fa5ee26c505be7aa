"""Load and reconcile deliveries, each of which arrives as both a CSV mirror and a workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.broadcasts import broadcast_if_small
from shelfcast.schemas import LINE_COLUMNS, REQUIRED_COLUMNS
from shelfcast.session import run_concurrently
from shelfcast.sources.balance import repartition_documents
from shelfcast.sources.mirrors import mirror_rows
from shelfcast.sources.sheets import LOADED, UNREADABLE, Deliveries, load_deliveries
from shelfcast.sources.tables import stack
from shelfcast.sources.workbooks import workbook_rows
from shelfcast.storage import files
from shelfcast.storage.scratch import materialize


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the ``path`` and ``content`` of every matching file. Empty files have null content."""
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter=pattern).select(
        "path", "content"
    )
    # Spark lists zero-byte files but returns no rows for them, which would hide a failed delivery.
    empty_files = materialize(
        files.listed_paths(files_df).join(files_df, "path", "left_anti")
    )
    return stack(files_df, empty_files)


def read_delivery_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the matching files under a folder as a table of delivered files.

    ``delivery_id`` is the file name's numeric suffix, as in ``outlet_00042.zip``, falling back
    to a hash of the name without its extension.
    """
    files_df = read_files(spark, folder, pattern)
    stem = F.regexp_extract("path", r"([^/]*)\.[^./]*$", 1)
    numeric_suffix = F.regexp_extract(stem, r"\d+$", 0).try_cast("bigint")
    deliveries = files_df.select(
        F.coalesce(numeric_suffix, F.xxhash64(stem)).alias("delivery_id"),
        F.col("path").alias("file_name"),
        "content",
    )
    duplicate = (
        deliveries.groupBy("delivery_id").count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"several files in {folder} are numbered {duplicate.delivery_id}"
        )
    return repartition_documents(deliveries)


def load_with_fallback(mirrors: DataFrame, archives: DataFrame) -> Deliveries:
    """Load each delivery from its mirror file, falling back to its workbook if that is unreadable.

    A readable mirror with invalid headers or values rejects the delivery without falling back.
    Workbooks are slow to parse, so they are opened only when needed.
    """
    primary = load_deliveries(mirror_rows(mirrors))
    readable_ids = primary.ledger.filter(F.col("status") != UNREADABLE).select(
        "delivery_id"
    )
    fallback_archives = archives.join(
        broadcast_if_small(readable_ids), "delivery_id", "left_anti"
    )
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    fallback = load_deliveries(
        workbook_rows(fallback_archives.repartition(parallelism, "delivery_id"))
    )

    def union_with_source(mirror_df: DataFrame, workbook_df: DataFrame) -> DataFrame:
        return mirror_df.withColumn("source", F.lit("mirror")).unionByName(
            workbook_df.withColumn("source", F.lit("workbook"))
        )

    mirror_only_ledger = primary.ledger.join(
        fallback.ledger, "delivery_id", "left_anti"
    )
    lines = union_with_source(primary.lines, fallback.lines)
    ledger = union_with_source(mirror_only_ledger, fallback.ledger)
    return Deliveries(
        lines.select("delivery_id", "source", *LINE_COLUMNS),
        ledger.select("delivery_id", "source", "status", "reason"),
    )


def compare_sources(mirrors: DataFrame, archives: DataFrame) -> DataFrame:
    """Count the unmatched lines on each side for deliveries that are valid in both sources.

    Lines are compared on the required columns and matched one-to-one by counting the
    occurrences of each distinct line in each source.
    """
    mirror, workbook = run_concurrently(
        mirrors.sparkSession,
        [
            lambda: load_deliveries(mirror_rows(mirrors), REQUIRED_COLUMNS),
            lambda: load_deliveries(workbook_rows(archives), REQUIRED_COLUMNS),
        ],
    )
    mirror_count = F.col("in_mirror")
    workbook_count = F.col("in_workbook")
    counts = (
        mirror.lines.withColumn("is_mirror", F.lit(True))
        .unionByName(workbook.lines.withColumn("is_mirror", F.lit(False)))
        .groupBy("delivery_id", *REQUIRED_COLUMNS)
        .agg(
            F.count_if("is_mirror").alias("in_mirror"),
            F.count_if(~F.col("is_mirror")).alias("in_workbook"),
        )
        .groupBy("delivery_id")
        .agg(
            F.sum(mirror_count).alias("mirror_lines"),
            F.sum(workbook_count).alias("workbook_lines"),
            F.sum(F.greatest(mirror_count - workbook_count, F.lit(0))).alias(
                "only_mirror"
            ),
            F.sum(F.greatest(workbook_count - mirror_count, F.lit(0))).alias(
                "only_workbook"
            ),
        )
    )
    valid_mirror_ids, valid_workbook_ids = (
        source.ledger.filter(F.col("status") == LOADED).select("delivery_id")
        for source in (mirror, workbook)
    )
    return (
        valid_mirror_ids.join(valid_workbook_ids, "delivery_id")
        .join(counts, "delivery_id", "left")
        .fillna(0)
        .withColumn("same", F.col("only_mirror") + F.col("only_workbook") == 0)
    )
