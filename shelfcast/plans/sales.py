"""Reports on the sales history and audits of the training mart."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audits, marts, returns, sales_reports
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.plans.inputs import (
    read_all_lines,
    read_dated_sales,
    read_history,
    read_sales,
)
from shelfcast.sources.tables import read_table


def product_ranking(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank all products by units sold to show the demand covered by any top-N cutoff."""
    return sales_reports.rank_products(read_sales(spark, data_dir), top_n)


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's distinct descriptions with their frequency and dates of use."""
    return sales_reports.rank_descriptions(read_sales(spark, data_dir))


def weekly_product_report(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Report weekly sales of the top products, with descriptions and week-over-week change."""
    return sales_reports.weekly_report(read_sales(spark, data_dir), top_n)


def country_daily_sales(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Build a training mart per country from the daily sales of that country's top products."""
    return marts.country_marts(read_sales(spark, data_dir), top_n)


def top_products_by_week(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Reconstruct the point-in-time top products that each Monday's run would have selected."""
    return sales_reports.best_sellers_by_week(read_dated_sales(spark, data_dir), top_n)


def net_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand net of the cancelled orders that the mart still includes."""
    return returns.net_demand(read_history(spark, data_dir))


def mart_reconciliation(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Reconcile raw lines with the mart by month, attributing each dropped line to a rule."""
    return audits.reconcile(read_history(spark, data_dir), top_n)


def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate sale lines, which cleaning keeps, inflate daily demand."""
    return audits.duplicate_demand_by_day(read_history(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sales arrival delays, which indicate how incomplete the holdout's last days are."""
    return audits.arrival_delay_distribution(
        read_table(spark, data_dir, "line_batches")
    )


def mart_changes(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Preview the mart rows that the new batches would insert, update or delete."""
    return audits.mart_differences(read_all_lines(spark, data_dir), top_n)
