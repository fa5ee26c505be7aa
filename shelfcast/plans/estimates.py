"""Jobs that accept a small, bounded error in exchange for fixed memory use and shuffle size."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import sketches
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.splits import TRAIN, in_split, split_frame
from shelfcast.plans.inputs import (
    read_dated_sales,
    read_history,
    read_sales,
    read_scored_log,
    read_series,
)


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by product and month (daily counts are not additive)."""
    return sketches.order_counts(read_dated_sales(spark, data_dir))


def approx_top_products(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Estimate the best sellers without keeping a total for every product."""
    return sketches.approx_best_sellers(read_sales(spark, data_dir), top_n)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by month to help detect drift in the source data."""
    return sketches.column_profile(read_history(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate target and feature percentiles on the training set, for binning and thresholds."""
    features = split_frame(read_series(spark, data_dir))
    return sketches.feature_percentiles(features.filter(in_split(TRAIN)))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median and tail forecast errors, which the mean does not capture."""
    return sketches.error_percentiles(read_scored_log(spark, data_dir))
