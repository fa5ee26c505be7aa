"""Jobs that build and profile model features from daily demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features, marts, profiles, splits
from shelfcast.operators.features import LOOKBACK
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.series import TARGET, assign_series_ids, series_ids
from shelfcast.plans.inputs import read_dated_sales, read_series
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.storage import files, revisions
from shelfcast.storage.scratch import job_folder, materialize


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leakage-safe lag, mean and calendar features of every demand series."""
    return features.build_feature_frame(read_series(spark, data_dir))


def mart_feature_frame(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Build features for the top-selling products directly from the raw invoice lines."""
    sales = read_dated_sales(spark, data_dir)
    return features.build_feature_frame(materialize(marts.training_mart(sales, top_n)))


def calendar_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with missing dates zero-filled, so that lags count days, not rows."""
    return features.rows_with_full_lags(
        features.fill_calendar(read_series(spark, data_dir))
    )


def series_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ID and length of every series, so that training and scoring use the same IDs."""
    lengths = (
        read_series(spark, data_dir)
        .groupBy("stock_code")
        .agg(F.count("*").alias("n_rows"))
    )
    lookup_df = assign_series_ids(lengths).select(
        "stock_code",
        "series_id",
        "n_rows",
        (F.col("n_rows") > LOOKBACK.warm_up).alias("in_frame"),
    )
    return revisions.write_parquet(
        lookup_df, f"{job_folder(spark, out_dir)}/series_dictionary"
    )


def training_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export feature vectors and labels for external ML tools, partitioned by train/test split.

    Each partition is sorted by stock code and date. ``_features.json``, next to the partition
    directories, lists the feature names in vector order.
    """
    output_path = revisions.next_path(
        spark, f"{job_folder(spark, out_dir)}/training_matrix"
    )
    series = read_series(spark, data_dir)
    # Range-partition by stock code so that the window and the final sort share one shuffle.
    partitioned_df = features.with_series_id(
        series, series_ids(series)
    ).repartitionByRange("stock_code")
    features_df = features.rows_with_full_lags(partitioned_df)
    feature_cols = features.feature_names(features_df)
    matrix = features_df.select(
        *PRODUCT_DAY,
        splits.split_label(splits.feature_frame_end_date(series)).alias("split"),
        F.array(*[F.col(name).cast("double") for name in feature_cols]).alias(
            "features"
        ),
        F.col(TARGET).cast("double").alias("label"),
    ).sortWithinPartitions("split", *PRODUCT_DAY)
    files.write_json(spark, f"{output_path}/_features.json", {"features": feature_cols})
    matrix.write.parquet(output_path, "append", partitionBy="split")
    revisions.mark_complete(spark, output_path)
    return spark.read.schema(matrix.schema).parquet(output_path).select(*matrix.columns)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the train/test cutoff and whether both splits have enough rows."""
    return splits.summarise_split(read_series(spark, data_dir))


def series_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' date gaps, which determine whether a seven-row lag equals one week."""
    return profiles.gap_profile(read_series(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' weekday and month seasonality, which the calendar features rely on."""
    return profiles.seasonal_indexes(read_series(spark, data_dir))


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify series by demand regularity, since lag features only suit smooth demand."""
    return profiles.classify_demand(read_series(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outlier days that distort a series' rolling means for the next four weeks."""
    return profiles.find_spikes(read_series(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand and feature drift between the training and holdout sets."""
    return profiles.holdout_drift(splits.split_frame(read_series(spark, data_dir)))
