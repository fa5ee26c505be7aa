"""The star schema: a product dimension and a daily sales fact, built from staged sales."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.broadcasts import broadcast_codes, is_broadcastable
from shelfcast.operators.ordering import first_per_group, top_per_group
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.storage.scratch import materialize

# Number of best sellers in the training mart.
TOP_PRODUCTS = 50


def sales_order() -> list[Column]:
    """Return sort keys: units descending, then stock code as a deterministic tie-breaker."""
    return [F.desc("total_quantity"), F.asc("stock_code")]


def description_order() -> list[Column]:
    """Return sort keys: line count descending, then description ascending with nulls last."""
    return [F.desc("n_lines"), F.asc_nulls_last("description")]


def product_totals(
    sales: DataFrame, *groups: str, units: str = "quantity"
) -> DataFrame:
    """Sum all-time units per product into ``total_quantity``."""
    return sales.groupBy(*groups, "stock_code").agg(
        F.sum(units).alias("total_quantity")
    )


def best_sellers(totals: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by units. Each task emits only its local top ``top_n``."""
    return totals.orderBy(*sales_order()).limit(top_n)


def ranked_best_sellers(totals: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Rank the best sellers from 1. The unpartitioned window sees at most ``top_n`` rows."""
    rank = F.row_number().over(Window.orderBy(*sales_order()))
    return best_sellers(totals, top_n).withColumn("sales_rank", rank)


def filter_best_sellers(
    df: DataFrame, top_n: int = TOP_PRODUCTS, totals: DataFrame | None = None
) -> DataFrame:
    """Filter to the best sellers without shuffling ``df`` on the skewed ``stock_code`` key.

    If ``totals`` is omitted, it is computed from ``df``, which must then contain sales.
    """
    totals = product_totals(df) if totals is None else totals
    top_codes = best_sellers(totals, top_n).select("stock_code")
    return df.join(broadcast_codes(top_codes, top_n), "stock_code", "left_semi")


def daily_units(sales: DataFrame, *groups: str) -> DataFrame:
    """Sum units per product and day, the only fact measure needed for forecasting."""
    return sales.groupBy(*groups, *PRODUCT_DAY).agg(
        F.sum("quantity").alias("units_sold")
    )


def daily_sales(sales: DataFrame, *groups: str) -> DataFrame:
    """Aggregate units, revenue and the exact order count for each product-day with a sale.

    Spark's first shuffle key includes the invoice, which spreads a hot product-day across tasks.
    """
    return sales.groupBy(*groups, *PRODUCT_DAY).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("invoice").alias("n_orders"),
    )


def training_mart(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Build daily sales for the all-time best sellers."""
    return daily_sales(filter_best_sellers(sales, top_n))


def marts_as_of(
    sales: DataFrame, as_of_dates: Sequence[date], top_n: int = TOP_PRODUCTS
) -> list[DataFrame]:
    """Build a point-in-time mart of the best sellers' daily units for each as-of date.

    Dates must be ascending. Regardless of their number, sales are scanned twice: once to rank
    and once to aggregate.
    """
    date_filters = [
        F.col("invoice_date") <= F.lit(as_of_date) for as_of_date in as_of_dates
    ]
    # Sales up to the first date count toward every ranking, so collapse them into one total.
    clamped_sales = sales.withColumn(
        "invoice_date", F.greatest("invoice_date", F.lit(as_of_dates[0]))
    )
    ranking_units = materialize(daily_units(clamped_sales))
    totals_by_date = [
        product_totals(ranking_units.filter(date_filter), units="units_sold")
        for date_filter in date_filters
    ]
    top_products = reduce(
        DataFrame.union, [best_sellers(totals, top_n) for totals in totals_by_date]
    )
    candidate_codes = broadcast_codes(
        top_products.select("stock_code"), len(as_of_dates) * top_n
    )
    daily = materialize(
        daily_units(sales.join(candidate_codes, "stock_code", "left_semi"))
    )
    return [
        filter_best_sellers(
            snapshot, top_n, product_totals(snapshot, units="units_sold")
        )
        for snapshot in map(daily.where, date_filters)
    ]


def country_marts(
    sales: DataFrame,
    top_n: int = TOP_PRODUCTS,
    aggregate_daily: Callable[..., DataFrame] = daily_sales,
) -> DataFrame:
    """Build daily aggregates for each country's best sellers, with a per-country ``sales_rank``.

    A null country is treated as a separate market. Small rankings are broadcast to filter sales
    before any shuffle. Large ones are joined to the daily aggregates, where each join key has
    at most one row per day.
    """
    totals = product_totals(sales, "country")
    rankings = materialize(
        top_per_group(totals, ["country"], sales_order(), top_n, "sales_rank")
    )
    top_products = rankings.select(
        F.col("country").alias("market"),
        F.col("stock_code").alias("listed_code"),
        "sales_rank",
    )
    join_condition = F.equal_null("country", "market") & (
        F.col("stock_code") == F.col("listed_code")
    )
    if is_broadcastable(top_products):
        top_products = F.broadcast(top_products)
        sales = sales.join(top_products, join_condition, "left_semi")
    return (
        aggregate_daily(sales, "country")
        .join(top_products, join_condition)
        .drop("market", "listed_code")
    )


def description_counts(sales: DataFrame) -> DataFrame:
    """Count sale lines per product and description, including null descriptions."""
    return sales.groupBy("stock_code", "description").agg(F.count("*").alias("n_lines"))


def most_frequent_descriptions(counts: DataFrame) -> DataFrame:
    """Return the description with the highest line count for each product."""
    top_descriptions = first_per_group(counts, ["stock_code"], description_order())
    return top_descriptions.select("stock_code", "description")


def product_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per sold product with its most frequent description."""
    return most_frequent_descriptions(description_counts(sales))


def dimension_and_top_sales(
    sales: DataFrame, description_totals: DataFrame, top_n: int = TOP_PRODUCTS
) -> tuple[DataFrame, DataFrame]:
    """Return the product dimension and the best sellers' sales.

    ``description_totals`` holds the sales' ``n_lines`` and ``quantity`` per product and
    description. It is used both to select descriptions and to rank products.
    """
    return most_frequent_descriptions(description_totals), filter_best_sellers(
        sales, top_n, product_totals(description_totals)
    )
