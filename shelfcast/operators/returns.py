"""Compute net demand by matching each cancellation to its original sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.lines import is_credit
from shelfcast.functions.values import nan_as_null
from shelfcast.operators.broadcasts import prefilter_by_key_hash
from shelfcast.operators.staging import dated_sales
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.storage.scratch import materialize

PRODUCT_CUSTOMER_KEY = ("stock_code", "customer_id")


def match_credits(lines: DataFrame) -> DataFrame:
    """Return credited units with the ``sale_date`` of the latest sale at or before each credit.

    This as-of join on product and customer runs at daily grain. A credit matches its own day if
    that day's first sale is at or before it, and otherwise the previous day with a sale. The
    window therefore holds one row per day, regardless of how many lines a customer has.
    """
    credits = materialize(
        nan_as_null(lines.filter(is_credit() & F.col("invoice_ts").isNotNull()))
        .groupBy(*PRODUCT_CUSTOMER_KEY, "invoice_ts")
        .agg((-F.sum("quantity")).alias("returned"))
        .withColumn("invoice_date", F.col("invoice_ts").cast("date"))
    )
    credit_days = credits.filter(F.col("customer_id").isNotNull()).select(
        *PRODUCT_CUSTOMER_KEY, "invoice_date"
    )
    sale_times = (
        prefilter_by_key_hash(
            dated_sales(lines), credit_days.select(*PRODUCT_CUSTOMER_KEY)
        )
        .filter(F.col("customer_id").isNotNull())
        .select(
            *PRODUCT_CUSTOMER_KEY, "invoice_date", F.col("invoice_ts").alias("sold_at")
        )
    )
    preceding_window = (
        Window.partitionBy(*PRODUCT_CUSTOMER_KEY)
        .orderBy("invoice_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sale_day = F.when(F.col("first_sale_ts").isNotNull(), F.col("invoice_date"))
    customer_days = (
        sale_times.unionByName(credit_days, allowMissingColumns=True)
        .groupBy(*PRODUCT_CUSTOMER_KEY, "invoice_date")
        .agg(
            F.min("sold_at").alias("first_sale_ts"),
            F.bool_or(F.isnull("sold_at")).alias("has_credit"),
        )
        .withColumn("previous_sale_date", F.max(sale_day).over(preceding_window))
        .filter("has_credit")
    )
    sale_date = F.when(
        F.col("first_sale_ts") <= F.col("invoice_ts"), F.col("invoice_date")
    ).otherwise(F.col("previous_sale_date"))
    return credits.join(
        customer_days, [*PRODUCT_CUSTOMER_KEY, "invoice_date"], "left"
    ).select(*credits.columns, sale_date.alias("sale_date"))


def net_demand(lines: DataFrame) -> DataFrame:
    """Compute daily units net of returns. Unmatched credits are attributed to their own date."""
    is_matched = F.col("sale_date").isNotNull()
    returns = match_credits(lines).select(
        "stock_code",
        F.coalesce("sale_date", "invoice_date").alias("invoice_date"),
        F.when(is_matched, F.col("returned")).alias("matched_returns"),
        F.when(~is_matched, F.col("returned")).alias("unmatched_returns"),
    )
    sales = dated_sales(lines).select(
        *PRODUCT_DAY, F.col("quantity").alias("units_sold")
    )
    measures = ("units_sold", "matched_returns", "unmatched_returns")
    daily_totals = (
        sales.unionByName(returns, allowMissingColumns=True)
        .groupBy(*PRODUCT_DAY)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
    )
    return daily_totals.withColumn(
        "net_units",
        F.col("units_sold") - F.col("matched_returns") - F.col("unmatched_returns"),
    )
