"""Exact profiles of the demand series, used to validate feature and baseline assumptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.features import LOOKBACK, SEASON_LENGTH, rows_with_full_lags
from shelfcast.operators.ordering import SortedRanges, running_sum
from shelfcast.operators.series import TARGET, by_date
from shelfcast.operators.splits import TEST, TRAIN, in_split, last_date

# Cutoffs for the average demand interval (ADI, in days) and the squared coefficient of
# variation. From Syntetos et al., "On the Categorization of Demand Patterns", 2005.
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49

# Minimum ratio of daily units to the series' rolling mean that counts as a spike.
SPIKE_RATIO = 5.0


def gap_profile(series: DataFrame) -> DataFrame:
    """Profile each series' date gaps and how often a seven-row lag spans exactly one week."""
    day, window = F.col("invoice_date"), by_date()
    with_gaps = series.withColumns(
        {
            "gap": F.datediff(day, F.lag(day).over(window)) - 1,
            "season_span": F.datediff(day, F.lag(day, SEASON_LENGTH).over(window)),
            "in_frame": F.row_number().over(window) > LOOKBACK.warm_up,
        }
    )
    run_start = F.max(F.when(~F.col("gap").eqNullSafe(0), day)).over(window)
    is_aligned = F.col("in_frame") & (F.col("season_span") == SEASON_LENGTH)
    return (
        with_gaps.withColumn("run_length", F.datediff(day, run_start) + 1)
        .withColumn("days_before_end", F.datediff(last_date(series), day))
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.zeroifnull(F.sum("gap")).cast("int").alias("missing_days"),
            F.zeroifnull(F.max("gap")).alias("longest_gap"),
            F.max("run_length").alias("longest_run"),
            F.min("days_before_end").alias("idle_days"),
            F.count_if("in_frame").alias("frame_rows"),
            F.count_if(is_aligned).alias("aligned_rows"),
        )
    )


def seasonal_indexes(series: DataFrame) -> DataFrame:
    """Compute each series' mean units by weekday and by month, and the ratios to its overall mean."""
    season_cols = calendar_features(F.col("invoice_date"))
    totals = (
        series.withColumns(season_cols)
        .unpivot(["stock_code", TARGET], list(season_cols), "season_kind", "season")
        .groupBy("stock_code", "season_kind", "season")
        .agg(F.count("*").alias("n_days"), F.sum(TARGET).alias("units"))
    )
    series_window = Window.partitionBy("stock_code", "season_kind")
    overall_mean = F.sum("units").over(series_window) / F.sum("n_days").over(
        series_window
    )
    season_mean = F.col("units") / F.col("n_days")
    return totals.withColumns(
        {
            "mean_units": season_mean,
            "seasonal_index": F.when(overall_mean > 0, season_mean / overall_mean),
        }
    ).drop("units")


def classify_demand(series: DataFrame) -> DataFrame:
    """Classify each series with sales as 'smooth', 'erratic', 'intermittent' or 'lumpy'.

    The pattern depends on the average demand interval and the variability of demand size. Days
    with zero or negative units are excluded. A series with a single sale gets a null pattern.
    """
    n_sales, units = F.count("*"), F.col(TARGET)
    span_days = F.datediff(F.max("invoice_date"), F.min("invoice_date"))
    is_infrequent = F.col("days_between") > ADI_THRESHOLD
    is_variable = F.col("variation") > CV_SQUARED_THRESHOLD
    pattern = (
        F.when(is_infrequent & is_variable, "lumpy")
        .when(is_infrequent, "intermittent")
        .when(is_variable, "erratic")
        .when(F.col("sale_days") > 1, "smooth")
    )
    return (
        series.filter(units > 0)
        .groupBy("stock_code")
        .agg(
            n_sales.alias("sale_days"),
            F.try_divide(span_days, n_sales - 1).alias("days_between"),
            (F.var_pop(units) / F.avg(units) ** 2).alias("variation"),
        )
        .withColumn("pattern", pattern)
    )


def find_spikes(series: DataFrame, min_ratio: float = SPIKE_RATIO) -> DataFrame:
    """Return feature rows whose units are at least ``min_ratio`` times the prior 28-row mean.

    The mean is floored at one unit so that normal sales of slow-moving products are not flagged.
    """
    ratio = F.col(TARGET) / F.greatest("rolling_mean_28", F.lit(1.0))
    return (
        rows_with_full_lags(series)
        .select(
            "stock_code",
            "invoice_date",
            TARGET,
            "rolling_mean_28",
            ratio.alias("ratio"),
        )
        .filter(F.col("ratio") >= min_ratio)
    )


def holdout_drift(features: DataFrame) -> DataFrame:
    """Measure drift between the train and test splits for the target and each demand feature.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic: the maximum distance between the
    two empirical CDFs. The result is empty if either split is empty.
    """
    value_cols = [TARGET, *LOOKBACK.names]
    splits = (TRAIN, TEST)
    histogram = (
        features.select("split", *[F.col(name).cast("double") for name in value_cols])
        .unpivot("split", value_cols, "feature", "value")
        .groupBy("feature", "value")
        .agg(*[F.count_if(in_split(split)).alias(split) for split in splits])
    )
    ranges = SortedRanges.of(histogram, ["value"], ["feature"])
    cumulative = ranges.accumulate(
        {f"{split}_so_far": running_sum(F.col(split)) for split in splits}
    )
    # Every row has every feature, so any one feature's histogram gives the split sizes.
    target_histogram = ranges.rows.filter(F.col("feature") == TARGET)
    train_cdf, test_cdf = (
        F.try_divide(f"{split}_so_far", target_histogram.agg(F.sum(split)).scalar())
        for split in splits
    )
    means = [
        F.try_divide(F.sum(F.col("value") * F.col(split)), F.sum(split)).alias(
            f"{split}_mean"
        )
        for split in splits
    ]
    return (
        cumulative.withColumn("distance", F.abs(train_cdf - test_cdf))
        .groupBy("feature")
        .agg(*means, F.max("distance").alias("ks_distance"))
        .filter(F.col("ks_distance").isNotNull())
    )
