"""Streaming ingestion of delivered mirror files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import LINE_TYPES, STREAM_SCHEMAS, to_ddl
from shelfcast.session import run_concurrently
from shelfcast.sources.balance import repartition_documents
from shelfcast.sources.mirrors import mirror_rows
from shelfcast.sources.sheets import LOADED, load_deliveries
from shelfcast.storage.changes import AppendTable
from shelfcast.storage.scratch import job_folder
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_changes,
    read_stream,
)


def stream_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest mirror files as they arrive and return a ledger with each file's load status.

    Lines from valid files are appended to ``raw_lines``. Rejected files are written in full to
    ``quarantined_files``, with the rejection reason.
    """
    job_dir = f"{job_folder(spark, out_dir)}/stream_source_files"
    raw_table = AppendTable(
        spark, f"{job_dir}/raw_lines", f"delivery_id bigint, {to_ddl(LINE_TYPES)}"
    )
    quarantine_table = AppendTable(
        spark,
        f"{job_dir}/quarantined_files",
        f"{STREAM_SCHEMAS['mirror_files']}, status string, reason string",
    )
    ledger_table = AppendTable(
        spark,
        f"{job_dir}/ledger",
        "delivery_id bigint, status string, n_lines bigint, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz",
    )

    def ingest_batch(batch_df: DataFrame, change_id: int) -> None:
        load_result = load_deliveries(mirror_rows(repartition_documents(batch_df)))
        rejected_df = batch_df.join(
            load_result.ledger.filter(F.col("status") != LOADED), "delivery_id"
        )
        stored_df, _ = run_concurrently(
            spark,
            [
                lambda: raw_table.write(load_result.lines, change_id),
                lambda: quarantine_table.write(rejected_df, change_id),
            ],
        )
        stats_df = stored_df.groupBy("delivery_id").agg(
            F.count("*").alias("n_lines"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
        ledger_df = load_result.ledger.join(stats_df, "delivery_id", "left").fillna(
            {"n_lines": 0}
        )
        ledger_table.write(ledger_df, change_id)

    apply_changes(
        read_stream(spark, data_dir, "mirror_files", pace), ingest_batch, job_dir, pace
    )
    return ledger_table.read()
