"""Streaming jobs that process invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import hour_start
from shelfcast.functions.lines import has_blocking_violation, is_sale
from shelfcast.incremental.daily_sales import DailySalesTable
from shelfcast.operators import marts
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.staging import stage_sales
from shelfcast.storage.changes import KeyedTable
from shelfcast.storage.scratch import job_folder
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_changes,
    read_stream,
    run,
)

# A line delayed by more than this has missed a weekly run.
LATENESS_THRESHOLD = "INTERVAL 168 HOURS"


def stream_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming lines and append the sales to a staging table, with their arrival delay."""
    job_dir = f"{job_folder(spark, out_dir)}/stream_staging"
    lines_df = read_stream(spark, data_dir, "line_batches", pace)
    staged_df = (
        stage_sales(lines_df, "batch_id", "received_at")
        .withColumn(
            "days_late", F.datediff(F.col("received_at").cast("date"), "invoice_date")
        )
        .drop("received_at")
    )
    run(
        spark,
        staged_df.writeStream.format("parquet").option("path", f"{job_dir}/lines"),
        job_dir,
        pace,
    )
    return spark.read.schema(staged_df.schema).parquet(f"{job_dir}/lines")


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each product's daily units, revenue and exact order count as lines arrive."""
    job_dir = f"{job_folder(spark, out_dir)}/stream_daily_sales"
    table = DailySalesTable(spark, job_dir)
    apply_changes(
        read_stream(spark, data_dir, "line_batches", pace), table.apply, job_dir, pace
    )
    return table.rows.read().drop("in_history")


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int = TOP_PRODUCTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the best-seller ranking after every micro-batch.

    The state store holds each product's total. Totals only increase, so the only candidates are
    the previous top N and the products updated in this batch. The full state is never scanned.
    """
    job_dir = f"{job_folder(spark, out_dir)}/stream_top_products"
    ranking_table = KeyedTable(
        spark,
        f"{job_dir}/best_sellers",
        "stock_code string, sales_rank int, total_quantity bigint, last_sale_ts timestamp_ntz",
        ["sales_rank"],
    )

    def upsert_ranking(updates_df: DataFrame, change_id: int) -> None:
        candidates_df = (
            updates_df.unionByName(
                ranking_table.read(before=change_id).drop("sales_rank")
            )
            .groupBy("stock_code")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("total_quantity", "last_sale_ts")
                ]
            )
        )
        ranking_table.upsert(marts.ranked_best_sellers(candidates_df, top_n), change_id)

    totals_df = (
        stage_sales(read_stream(spark, data_dir, "invoice_lines", pace))
        .groupBy("stock_code")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.max("invoice_ts").alias("last_sale_ts"),
        )
    )
    apply_changes(totals_df, upsert_ranking, job_dir, pace)
    return ranking_table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count incoming lines per hour and flag hours with lines that would block the next build."""
    job_dir = f"{job_folder(spark, out_dir)}/stream_quality_monitor"
    is_late = F.col("received_at") > F.col("invoice_ts") + F.expr(LATENESS_THRESHOLD)
    hourly_counts_df = (
        read_stream(spark, data_dir, "line_batches", pace)
        .groupBy(hour_start(F.col("received_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_sale()).alias("sale_lines"),
            F.count_if(has_blocking_violation()).alias("faulty_lines"),
            F.count_if(is_late).alias("late_lines"),
        )
        .withColumn("alert", F.col("faulty_lines") > 0)
    )
    table = KeyedTable(
        spark, f"{job_dir}/hours", hourly_counts_df.schema, ["hour_start"]
    )
    apply_changes(hourly_counts_df, table.upsert, job_dir, pace)
    return table.read()
