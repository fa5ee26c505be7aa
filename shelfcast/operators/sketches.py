"""Approximate counts and quantiles using fixed-size, mergeable sketches."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.dates import month_start
from shelfcast.functions.values import nan_as_null
from shelfcast.operators.features import LOOKBACK
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.series import TARGET
from shelfcast.schemas import LINE_COLUMNS

# 2**13 registers give a standard error of about 1.2%; low cardinalities are nearly exact.
HLL_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
ERROR_PERCENTILES = (50, 90, 99)

# Maximum error in a top product's estimated quantity, as a fraction of total units.
TOP_PRODUCT_ERROR = 0.0002


def _distinct_sketch(col_name: str) -> Column:
    # Hash first so the sketch can handle timestamps, doubles and empty strings.
    hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
    return F.hll_sketch_agg(hashed, HLL_PRECISION)


def order_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by product and month, including all rollups.

    HLL sketches are built once at the finest grain, then merged for subtotals and the grand total.
    """
    sketch_cols = {"approx_orders": "invoice", "approx_customers": "customer_id"}
    month = month_start(F.col("invoice_date")).alias("month_start")
    by_product_month = sales.groupBy("stock_code", month).agg(
        F.count("*").alias("n_lines"),
        *[_distinct_sketch(column).alias(name) for name, column in sketch_cols.items()],
    )
    keys = ("stock_code", "month_start")
    rollup_grains = F.lit(["product", "month", "all"])
    rollups = by_product_month.groupingSets(
        [["stock_code"], ["month_start"], []], *keys
    ).agg(
        F.element_at(rollup_grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("n_lines").alias("n_lines"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_cols],
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketch_cols]
    return (
        by_product_month.withColumn("grain", F.lit("product_month"))
        .unionByName(rollups)
        .select("grain", *keys, "n_lines", *estimates)
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Compute exact null/NaN counts and approximate distinct counts per month and line column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in LINE_COLUMNS
    ]
    return (
        nan_as_null(lines)
        .groupBy(month_start(F.col("invoice_ts")).alias("month_start"))
        .agg(F.array(*profiles).alias("profiles"))
        .select("month_start", F.inline("profiles"))
    )


def feature_percentiles(features: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of the target and each demand feature, without interpolation."""
    col_names = [TARGET, *LOOKBACK.names]
    probs = [pct / 100 for pct in range(1, 100)]
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(
                F.col(name).cast("double"), probs, QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in col_names
    ]
    return (
        features.agg(
            F.count("*").alias("n_train"), F.array(*summaries).alias("summaries")
        )
        .select("n_train", F.inline("summaries"))
        .select("feature", "n_train", F.posexplode("at").alias("index", "approx_value"))
        .select("feature", (F.col("index") + 1).alias("pct"), "n_train", "approx_value")
    )


def error_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = ERROR_PERCENTILES
) -> DataFrame:
    """Compute the maximum and approximate percentiles of absolute error for each product."""
    error = metrics.absolute_error("prediction")
    estimates = F.percentile_approx(
        error, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return scored.groupBy("stock_code").agg(
        F.count("*").alias("n_rows"),
        F.max(error).alias("max_error"),
        *[
            estimates[index].alias(f"p{pct}_error")
            for index, pct in enumerate(percentiles)
        ],
    )


def approx_best_sellers(
    sales: DataFrame, top_n: int = TOP_PRODUCTS, max_error: float = TOP_PRODUCT_ERROR
) -> DataFrame:
    """Rank the top products by units, underestimating each by at most ``max_error * all_units``.

    Each task keeps a fixed number of counters, so memory use and shuffle size do not grow with
    the number of products. Spark's ``approx_top_k`` counts rows and cannot weight them by quantity.
    """
    capacity = max(math.ceil(1 / max_error), top_n)
    summaries = sales.select("stock_code", "quantity").mapInArrow(
        lambda batches: _summarise_partition(batches, capacity),
        f"stock_code string, quantity {dict(sales.dtypes)['quantity']}",
    )
    is_total = F.isnull("stock_code")
    sort_cols = [is_total.desc(), F.desc("approx_quantity"), F.asc("stock_code")]
    rank_window = Window.orderBy(*sort_cols)
    return (
        summaries.groupBy("stock_code")
        .agg(F.sum("quantity").alias("approx_quantity"))
        .orderBy(*sort_cols)
        .limit(top_n + 1)
        .select(
            (F.row_number().over(rank_window) - 1).alias("sales_rank"),
            "stock_code",
            "approx_quantity",
            F.first("approx_quantity").over(rank_window).alias("all_units"),
        )
        .filter(~is_total)
    )


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted Misra-Gries summary, then its exact total under a null key.

    The summaries can be merged without losing their error bound (Agarwal et al., "Mergeable
    Summaries", 2012).
    """
    counters, total = None, 0
    for batch in batches:
        total += pc.sum(batch["quantity"], min_count=0).as_py()
        combined = pa.Table.from_batches(
            [batch, *(counters.to_batches() if counters else [])]
        )
        sums = combined.group_by("stock_code", use_threads=False).aggregate(
            [("quantity", "sum")]
        )
        codes = sums["stock_code"]
        units = sums["quantity_sum"]
        if len(units) > capacity:
            sort_indices = pc.array_sort_indices(units, order="descending")
            top_indices = sort_indices[:capacity]
            cutoff = units[sort_indices[capacity].as_py()]
            codes = codes.take(top_indices)
            units = pc.subtract(units.take(top_indices), cutoff)
        counters = pa.table([codes, units], schema=batch.schema)
    if counters:
        yield from counters.to_batches()
        yield pa.record_batch([[None], [total]], schema=counters.schema)
