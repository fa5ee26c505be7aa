"""Operators for daily demand time series.

After daily aggregation, a series has at most one row per calendar day. This bounds the size of
each per-product window partition, however skewed the input is.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_row_number
from shelfcast.schemas import PRODUCT_DAY

TARGET = "units_sold"


def by_date(*group_cols: str) -> WindowSpec:
    """Return a date-ordered window partitioned by product and any ``group_cols``, e.g. country."""
    return Window.partitionBy(*group_cols, "stock_code").orderBy("invoice_date")


def aggregate_daily_demand(demand: DataFrame) -> DataFrame:
    """Sum units per product and day, dropping rows with a null product, date or target."""
    valid_demand = demand.filter(
        F.col("stock_code").isNotNull()
        & F.col("invoice_date").isNotNull()
        & F.col(TARGET).isNotNull()
    )
    return valid_demand.groupBy(*PRODUCT_DAY).agg(F.sum(TARGET).alias(TARGET))


def assign_series_ids(stock_codes: DataFrame) -> DataFrame:
    """Add ``series_id``, the zero-based lexicographic rank, to distinct stock codes."""
    ranked = with_row_number(stock_codes, "series_id", ["stock_code"])
    return ranked.withColumn("series_id", (F.col("series_id") - 1).cast("int"))


def series_ids(series: DataFrame) -> DataFrame:
    """Return the series ID of every stock code, regardless of series length."""
    return assign_series_ids(series.select("stock_code").distinct())


def latest_rows(series: DataFrame, n_rows: int) -> DataFrame:
    """Collect each product's latest ``n_rows`` rows into the ``days`` array, oldest first."""
    return series.groupBy("stock_code").agg(
        last_values(collect_in_date_order(), n_rows).alias("days")
    )


def collect_in_date_order() -> Column:
    """Aggregate a series into an array of (date, units) structs, oldest first."""
    return F.sort_array(F.collect_list(F.struct("invoice_date", TARGET)))


def last_values(values: Column, n: int) -> Column:
    """Return the last ``n`` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)
