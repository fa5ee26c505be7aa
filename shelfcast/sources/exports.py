"""Read full exports of invoice lines, inferring the format from the file extension."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import LINE_COLUMNS
from shelfcast.sources.balance import repartition_documents
from shelfcast.sources.deliveries import read_files
from shelfcast.sources.mirrors import RECORD
from shelfcast.sources.sheets import LOADED, UNREADABLE, load_deliveries
from shelfcast.sources.workbooks import workbook_rows

CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


class UnreadableExport(OSError):
    """Raised when an export is corrupt or empty, as opposed to readable but invalid."""


def read_export(
    spark: SparkSession, path: str, time_format: str | None = None
) -> DataFrame:
    """Read a path or glob by extension (``.csv``, ``.zip`` or ``.orc``), defaulting to Parquet.

    Unlike a set of deliveries, an export is all-or-nothing: any corrupt part fails the job.
    Workbook values are cast on read, so they need ``time_format`` at this stage.
    """
    match PurePosixPath(path).suffix.lower():
        case ".csv":
            return _read_csv(spark, path)
        case ".zip":
            return _read_workbooks(spark, path, time_format)
        case ".orc":
            return spark.read.orc(path)
    return spark.read.parquet(path)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    # Enable multiLine only when needed, as it stops Spark from splitting a file across tasks.
    line = F.col("value")
    partial_records = spark.read.text(path).filter(
        line.contains('"') & ~line.rlike(rf"\A{RECORD}")
    )
    df = spark.read.csv(
        path, mode="FAILFAST", multiLine=not partial_records.isEmpty(), **CSV_OPTIONS
    )
    if not df.columns:
        raise UnreadableExport(f"cannot load {path}: it is empty")
    return df


def _read_workbooks(
    spark: SparkSession, path: str, time_format: str | None
) -> DataFrame:
    archives = read_files(spark, path).withColumn("delivery_id", F.xxhash64("path"))
    loaded = load_deliveries(
        workbook_rows(repartition_documents(archives)), time_format=time_format
    )
    if rejected := loaded.ledger.filter(F.col("status") != LOADED).first():
        error_class = UnreadableExport if rejected.status == UNREADABLE else ValueError
        raise error_class(f"cannot load {path}: {rejected.reason}")
    return loaded.lines.select(*LINE_COLUMNS)
