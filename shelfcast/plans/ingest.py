"""Jobs that ingest delivered files and diagnose load failures."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.build import load_raw
from shelfcast.sources import deliveries, layouts, mirrors
from shelfcast.sources.cache import read_or_build_cache
from shelfcast.sources.sheets import LOADED, Deliveries, load_deliveries
from shelfcast.sources.tables import read_file_table, read_table
from shelfcast.sources.workbooks import workbook_rows
from shelfcast.storage import files, revisions
from shelfcast.storage.scratch import job_folder
from shelfcast.storage.warehouse import RAW_TRANSACTIONS, Warehouse

logger = logging.getLogger(__name__)

LINE_CACHE = "line_cache"


def _write_rejected(loaded: Deliveries, folder: str) -> None:
    rejected = loaded.ledger.filter(F.col("status") != LOADED)
    revisions.write_parquet(rejected, folder)


def _load_both_sources(spark: SparkSession, data_dir: str) -> Deliveries:
    return deliveries.load_with_fallback(
        read_file_table(spark, data_dir, "mirror_files"),
        read_table(spark, data_dir, "workbook_archives"),
    )


def read_through_cache(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read delivered lines from the cache in ``folder``, building it if missing or incomplete."""

    def read_sources() -> DataFrame:
        loaded = _load_both_sources(spark, data_dir)
        _write_rejected(loaded, f"{folder}/rejected_deliveries")
        return loaded.lines

    return read_or_build_cache(spark, f"{folder}/{LINE_CACHE}", read_sources)


def ingest_with_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each delivery's mirror file, or its workbook as fallback, into the cache and raw table.

    Deliveries that produce no rows are written to ``rejected_deliveries`` with the reason. The
    raw table's row count is written to ``last_load.json``.
    """
    folder = job_folder(spark, out_dir)
    lines = read_through_cache(spark, data_dir, folder)
    raw_row_count = load_raw(Warehouse(spark, folder), lines).count()
    logger.info("the raw table now holds %d lines", raw_row_count)
    files.write_json(spark, f"{folder}/last_load.json", {"raw_rows": raw_row_count})
    return lines


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Ingest all zipped workbooks, recording each line's source sheet and row.

    With ``loose_files``, zip files are read directly from ``data_dir`` instead of from a table.
    Archives that produce no rows are written to ``rejected_archives`` with the reason.
    """
    if loose_files:
        archives = deliveries.read_delivery_folder(spark, data_dir, "*.zip")
    else:
        archives = read_file_table(spark, data_dir, "workbook_archives")
    folder = job_folder(spark, out_dir)
    loaded = load_deliveries(workbook_rows(archives))
    _write_rejected(loaded, f"{folder}/rejected_archives")
    return revisions.write_parquet(loaded.lines, f"{folder}/workbook_lines")


def ingest_extra_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_formats: Sequence[str] = layouts.TIME_FORMATS,
) -> DataFrame:
    """Load mirror files with varying schemas into the raw table, preserving extra columns.

    Each file is parsed with the first of ``time_formats`` that matches all its timestamps. Files
    that produce no rows are written to ``rejected_files`` with the reason.
    """
    folder = job_folder(spark, out_dir)
    loaded = layouts.load_layouts(
        read_file_table(spark, data_dir, "mirror_files"), time_formats
    )
    _write_rejected(loaded, f"{folder}/rejected_files")
    raw_df = Warehouse(spark, folder).replace(
        RAW_TRANSACTIONS, layouts.expand_extra_columns(loaded.lines)
    )
    return layouts.list_extras(raw_df)


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report each delivery's selected source or rejection reason."""
    loaded = _load_both_sources(spark, data_dir)
    line_counts = loaded.lines.groupBy("delivery_id").agg(F.count("*").alias("n_lines"))
    return loaded.ledger.join(line_counts, "delivery_id", "left").fillna({"n_lines": 0})


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each mirror file's header for missing, colliding and unknown columns."""
    return mirrors.check_headers(read_table(spark, data_dir, "mirror_files"))


def source_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate unparsable timestamps and numbers in the mirror files so they can be fixed."""
    return mirrors.unparsable_fields(read_file_table(spark, data_dir, "mirror_files"))


def source_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each delivery's mirror file and workbook match, so fallback changes no data."""
    return deliveries.compare_sources(
        read_file_table(spark, data_dir, "mirror_files"),
        read_file_table(spark, data_dir, "workbook_archives"),
    )
