"""Time-based train/test split of a feature frame, with one cutoff date for all series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.features import LOOKBACK, rows_with_full_lags
from shelfcast.operators.series import TARGET

# Length of the trailing holdout period, and the minimum row count for each split.
HOLDOUT_DAYS = 28
MIN_TRAIN_ROWS = 100
MIN_TEST_ROWS = 10

TRAIN, TEST = "train", "test"


def last_date(df: DataFrame) -> Column:
    """Return the latest ``invoice_date`` as a scalar subquery."""
    return df.agg(F.max("invoice_date")).scalar()


def feature_frame_end_date(series: DataFrame) -> Column:
    """Return the last date of the feature frame without computing the features."""
    series_stats = series.groupBy("stock_code").agg(
        F.count(TARGET).alias("n_rows"), F.max("invoice_date").alias("invoice_date")
    )
    return last_date(series_stats.filter(F.col("n_rows") > LOOKBACK.warm_up))


def is_held_out(end_date: Column) -> Column:
    """Return whether a row is after the cutoff of the holdout period ending on ``end_date``."""
    return F.col("invoice_date") > F.date_sub(end_date, HOLDOUT_DAYS)


def split_label(end_date: Column) -> Column:
    """Label holdout rows 'test' and all other rows 'train'."""
    return F.when(is_held_out(end_date), TEST).otherwise(TRAIN)


def in_split(split_name: str) -> Column:
    """Return whether a row belongs to the given split."""
    return F.col("split") == split_name


def split_frame(series: DataFrame) -> DataFrame:
    """Build the feature frame and label each row 'train' or 'test' in the ``split`` column."""
    return rows_with_full_lags(series).withColumn(
        "split", split_label(feature_frame_end_date(series))
    )


def split_sizes() -> list[Column]:
    """Return the ``n_train``, ``n_test`` and ``n_series`` aggregates for a split frame."""
    return [
        F.count_if(in_split(TRAIN)).alias("n_train"),
        F.count_if(in_split(TEST)).alias("n_test"),
        F.count_distinct("stock_code").alias("n_series"),
    ]


def split_sizes_per_series(series: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_train``, ``n_test`` and any extra aggregates for each series.

    Warm-up, train and test rows always occur in that order by date, so the sizes can be derived
    from counts without sorting.
    """
    n_feature_rows = F.greatest(F.count(TARGET) - LOOKBACK.warm_up, F.lit(0))
    n_test = F.least(F.count_if("held_out"), n_feature_rows)
    return (
        series.withColumn("held_out", is_held_out(feature_frame_end_date(series)))
        .groupBy("stock_code")
        .agg(
            (n_feature_rows - n_test).alias("n_train"),
            n_test.alias("n_test"),
            *extra_aggs
        )
    )


def has_enough_data() -> Column:
    """Return whether ``n_train`` and ``n_test`` meet the minimums to train and evaluate a model."""
    return (F.col("n_train") >= MIN_TRAIN_ROWS) & (F.col("n_test") >= MIN_TEST_ROWS)


def summarise_split(series: DataFrame) -> DataFrame:
    """Return one row with the cutoff date, the split sizes and whether they meet the minimums."""
    has_feature_rows = F.col("n_train") + F.col("n_test") > 0
    end_date = F.max(F.when(has_feature_rows, F.col("series_end")))
    return (
        split_sizes_per_series(series, F.max("invoice_date").alias("series_end"))
        .agg(
            end_date.alias("last_date"),
            F.date_sub(end_date, HOLDOUT_DAYS).alias("cutoff"),
            F.zeroifnull(F.sum("n_train")).alias("n_train"),
            F.zeroifnull(F.sum("n_test")).alias("n_test"),
            F.count_if(has_feature_rows).alias("n_series"),
            F.count_if(F.col("n_test") > 0).alias("n_test_series"),
            F.count_if(~has_feature_rows).alias("n_short_series"),
        )
        .withColumn("enough_data", has_enough_data())
    )
