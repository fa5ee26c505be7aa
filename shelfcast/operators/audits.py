"""Audits of how cleaning, the top-N product filter and new batches affect the mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.lines import rule_violations, is_sale
from shelfcast.functions.values import nan_as_null
from shelfcast.operators import marts
from shelfcast.operators.broadcasts import broadcast_codes
from shelfcast.operators.grouping import aggregate_by
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.staging import dated_sales
from shelfcast.schemas import LINE_COLUMNS, PRODUCT_DAY
from shelfcast.storage.scratch import materialize


def reconcile(lines: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Count lines and net units by month and outcome (``fate``). Each raw line has one outcome."""
    violations = rule_violations()
    outcome = (
        F.when(F.isnull("invoice"), "no_invoice")
        .when(violations["invoice"], "cancelled")
        .when(violations["quantity"], "bad_quantity")
        .when(violations["price"], "bad_price")
        .when(violations["stock_code"], "not_product")
        .when(F.col("total_quantity").isNotNull(), "in_mart")
        .otherwise("outside_top")
    )
    top_products = marts.best_sellers(
        marts.product_totals(lines.filter(is_sale())), top_n
    )
    return (
        lines.join(broadcast_codes(top_products, top_n), "stock_code", "left")
        .groupBy(
            month_start(F.col("invoice_ts")).alias("month_start"), outcome.alias("fate")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        )
    )


def duplicate_demand_by_day(lines: DataFrame) -> DataFrame:
    """Return the product-days with exact duplicate sale lines, and the excess demand they add."""
    sales = nan_as_null(lines.filter(is_sale()))
    line_counts = aggregate_by(sales, LINE_COLUMNS, F.count("*").alias("n"))
    n, quantity = F.col("n"), F.col("quantity")
    return (
        line_counts.groupBy(
            "stock_code", F.col("invoice_ts").cast("date").alias("invoice_date")
        )
        .agg(
            F.sum(n).alias("n_lines"),
            F.sum(n * quantity).alias("units_sold"),
            F.sum(n - 1).alias("surplus_lines"),
            F.sum((n - 1) * quantity).alias("surplus_units"),
        )
        .filter(F.col("surplus_lines") > 0)
    )


def arrival_delay_distribution(batches: DataFrame) -> DataFrame:
    """Aggregate sales by arrival delay in days, with the cumulative share of units received.

    A line dated after its arrival counts as on time. The windows process only one row per delay.
    """
    delay = F.datediff(F.col("received_at").cast("date"), "invoice_date")
    cumulative = Window.orderBy("days_late")
    overall = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        dated_sales(batches, "received_at")
        .groupBy(F.greatest(delay, F.lit(0)).alias("days_late"))
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"))
        .withColumn(
            "share_arrived",
            F.sum("units").over(cumulative) / F.sum("units").over(overall),
        )
    )


def mart_differences(lines: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Diff the mart built from all lines against the mart built from historical lines only.

    Historical lines have a null ``batch_id``. Both marts are computed with conditional aggregates
    in the same two passes over the lines.
    """
    sales = dated_sales(lines, "batch_id").withColumns(
        {
            "old_units": F.when(F.isnull("batch_id"), F.col("quantity")).cast("double"),
            "new_units": F.col("quantity").cast("double"),
        }
    )
    unit_sums = [F.sum(name).alias(name) for name in ("old_units", "new_units")]
    totals = materialize(sales.groupBy("stock_code").agg(*unit_sums))
    old_top, new_top = (
        marts.best_sellers(
            totals.withColumn("total_quantity", F.col(f"{side}_units")), top_n
        ).select("stock_code", F.lit(side).alias("side"))
        for side in ("old", "new")
    )
    top_products = (
        old_top.union(new_top)
        .groupBy("stock_code")
        .agg(
            *[
                F.bool_or(F.col("side") == side).alias(f"in_{side}")
                for side in ("old", "new")
            ]
        )
    )
    orders = (
        sales.join(broadcast_codes(top_products, 2 * top_n), "stock_code")
        .withColumns(
            {
                "old_units": F.when(F.col("in_old"), F.col("old_units")),
                "new_units": F.when(F.col("in_new"), F.col("new_units")),
            }
        )
        .groupBy(*PRODUCT_DAY, "invoice")
        .agg(*unit_sums)
    )
    daily_totals = orders.groupBy(*PRODUCT_DAY).agg(
        *unit_sums,
        F.nullifzero(F.count("old_units")).alias("old_orders"),
        F.nullifzero(F.count("new_units")).alias("new_orders"),
    )
    old = F.struct("old_units", "old_orders")
    new = F.struct("new_units", "new_orders")
    change_kind = (
        F.when(F.isnull("old_units"), "added")
        .when(F.isnull("new_units"), "removed")
        .otherwise("changed")
    )
    return daily_totals.filter(old != new).select(
        *PRODUCT_DAY,
        change_kind.alias("change_kind"),
        "old_units",
        "old_orders",
        "new_units",
        "new_orders",
    )
