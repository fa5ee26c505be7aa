"""Baseline forecasts that a trained model must outperform."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.features import (
    BASELINE,
    LOOKBACK,
    SEASON_LENGTH,
    mean_of_last,
    rows_with_full_lags,
)
from shelfcast.operators.series import TARGET, collect_in_date_order, latest_rows
from shelfcast.operators.splits import (
    HOLDOUT_DAYS,
    feature_frame_end_date,
    split_sizes_per_series,
)

SMOOTHING_PCTS = (10, 30, 50)


def backtest(series: DataFrame, fold_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Evaluate each lag and rolling mean as a forecast on every historical holdout fold.

    Fold 0 is the latest. ``improvement_pct`` is the gain over the fold's seasonal-naive MAE.
    """
    age_days = F.datediff(feature_frame_end_date(series), "invoice_date")
    baseline_mae = metrics.mae(BASELINE)
    scores = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_test"),
            metrics.mae(method).alias("mae"),
            metrics.rmse(method).alias("rmse"),
            metrics.gain_pct(metrics.mae(method), baseline_mae).alias(
                "improvement_pct"
            ),
        )
        for method in LOOKBACK.names
    ]
    return (
        rows_with_full_lags(series)
        .withColumn("fold", F.floor(age_days / fold_days).cast("int"))
        .groupBy("fold")
        .agg(F.array(*scores).alias("scores"))
        .select("fold", F.inline("scores"))
    )


def forecast_baselines(series: DataFrame, horizon: int = HOLDOUT_DAYS) -> DataFrame:
    """Generate seasonal-naive and rolling-mean forecasts for the days after each series ends.

    Both methods are recursive: earlier forecasts, clipped at zero, become history for later ones.
    """
    last_week = F.col(f"days.{TARGET}").cast("array<double>")

    def forecast(predict_next: Callable[[Column], Column]) -> Column:
        extended = F.aggregate(
            F.sequence(F.lit(1), F.lit(horizon)),
            last_week,
            lambda history, _: F.array_append(
                history, clip_at_zero(predict_next(history))
            ),
        )
        return F.slice(extended, SEASON_LENGTH + 1, horizon)

    forecasts = F.arrays_zip(
        forecast(lambda history: F.element_at(history, -SEASON_LENGTH)).alias(
            "naive_forecast"
        ),
        forecast(lambda history: mean_of_last(history, SEASON_LENGTH)).alias(
            "mean_forecast"
        ),
    )
    days_ahead = F.col("index") + 1
    return (
        latest_rows(series, SEASON_LENGTH)
        .filter(F.size("days") == SEASON_LENGTH)
        .withColumn("last_date", F.element_at("days.invoice_date", -1))
        .select(
            "stock_code",
            "last_date",
            F.posexplode(forecasts).alias("index", "forecasts"),
        )
        .select(
            "stock_code",
            days_ahead.alias("horizon"),
            F.date_add("last_date", days_ahead).alias("forecast_date"),
            "forecasts.*",
        )
    )


def score_smoothing(
    series: DataFrame, alpha_pcts: Sequence[int] = SMOOTHING_PCTS
) -> DataFrame:
    """Compute the one-step-ahead MAE of exponential smoothing for each series and alpha.

    The recursion is an array fold that stays in the JVM. The date range bounds the array's size.
    """
    alpha = F.col("alpha_pct") / 100

    def make_state(level: Column, error: Column) -> Column:
        return F.struct(level.alias("level"), error.alias("error"))

    def update(acc: Column, units: Column) -> Column:
        error = acc.error + F.abs(units - clip_at_zero(acc.level))
        return make_state(alpha * units + (1 - alpha) * acc.level, error)

    def smooth(level: Column, offset: Column | int, length: Column | int) -> Column:
        return F.aggregate(
            F.slice("units", offset + 1, length), make_state(level, F.lit(0.0)), update
        )

    n_warm_up = LOOKBACK.warm_up
    n_train = F.col("n_train")
    n_test = F.col("n_test")
    return (
        split_sizes_per_series(
            series, collect_in_date_order()[TARGET].cast("array<double>").alias("units")
        )
        .filter(n_train + n_test > 0)
        .withColumn("alpha_pct", F.explode(F.lit(list(alpha_pcts))))
        .withColumn("warm", smooth(F.get("units", 0), 1, n_warm_up - 1))
        .withColumn("train", smooth(F.col("warm.level"), n_warm_up, n_train))
        .withColumn("test", smooth(F.col("train.level"), n_warm_up + n_train, n_test))
        .select(
            "stock_code",
            "alpha_pct",
            "n_test",
            F.try_divide("train.error", n_train).alias("train_mae"),
            F.try_divide("test.error", n_test).alias("test_mae"),
            F.col("test.level").alias("final_level"),
        )
    )
