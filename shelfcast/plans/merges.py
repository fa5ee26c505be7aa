"""Jobs that incrementally merge new batches into a stored table instead of rebuilding it.

The first run loads the history. Later runs with the same ``out_dir`` ingest only unprocessed
lines, including late-arriving lines of a known batch, and never reread the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.incremental.daily_sales import DailySalesTable
from shelfcast.incremental.features import FeatureTable
from shelfcast.incremental.products import ProductTable
from shelfcast.plans.inputs import read_history
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_table
from shelfcast.storage.changes import Inbox
from shelfcast.storage.scratch import job_folder

HISTORY_BATCH_ID = 0


def _merge(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    table: DailySalesTable | ProductTable | FeatureTable,
) -> None:
    """Stage new lines as the inbox's next change, then apply pending changes to the table.

    The inbox records which lines belong to each change ID, so a restart replays exactly the
    interrupted change, even if more data has arrived since.
    """
    batches = read_table(spark, data_dir, "line_batches")
    inbox = Inbox(spark, f"{folder}/inbox", batches.schema, "batch_id")

    def load_history() -> None:
        if HISTORY_BATCH_ID not in table.rows.changes():
            history = read_history(spark, data_dir)
            null_timestamp = F.lit(None).cast("timestamp_ntz")
            table.apply(
                history.withColumn("received_at", null_timestamp), HISTORY_BATCH_ID
            )

    run_concurrently(spark, [load_history, lambda: inbox.take_in(batches)])
    for change_id in sorted(set(inbox.rows.changes()) - set(table.rows.changes())):
        table.apply(inbox.rows.read_changes([change_id]), change_id)


def merge_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and late batches into the all-product daily fact table and return the table.

    ``action`` marks each row as inserted, updated or unchanged relative to the historical load.
    """
    folder = f"{job_folder(spark, out_dir)}/daily_sales"
    table = DailySalesTable(spark, folder)
    _merge(spark, data_dir, folder, table)
    action = (
        F.when(~F.col("in_history"), "inserted")
        .when(F.isnull("last_received_at"), "unchanged")
        .otherwise("updated")
    )
    return (
        table.rows.read()
        .withColumn("action", action)
        .drop("last_received_at", "in_history")
    )


def merge_dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert products from new batches and return the dimension with old and new descriptions."""
    folder = f"{job_folder(spark, out_dir)}/dim_product"
    table = ProductTable(spark, folder)
    _merge(spark, data_dir, folder, table)
    initial_snapshot = table.rows.read(before=HISTORY_BATCH_ID + 1).select(
        "stock_code",
        F.col("description").alias("old_description"),
        F.lit(True).alias("was_known"),
    )
    action = (
        F.when(F.isnull("was_known"), "inserted")
        .when(F.col("description").eqNullSafe(F.col("old_description")), "unchanged")
        .otherwise("updated")
    )
    return (
        table.rows.read()
        .join(initial_snapshot, "stock_code", "left")
        .select("stock_code", "description", "old_description", action.alias("action"))
    )


def refresh_feature_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored features and return the rows recomputed for the batches."""
    folder = f"{job_folder(spark, out_dir)}/feature_frame"
    table = FeatureTable(spark, folder)
    _merge(spark, data_dir, folder, table)
    return table.rows.written_after(HISTORY_BATCH_ID)
