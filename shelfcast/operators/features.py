"""Backward-looking model features that exclude a row's own demand to prevent target leakage.

Lags and rolling means count rows, not days: in a series with gaps, ``lag_7`` is the seventh
previous observation. Run ``fill_calendar`` first to make them count calendar days.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.series import (
    TARGET,
    by_date,
    last_values,
    latest_rows,
    series_ids,
)

# The seasonal-naive forecast: in a series without gaps, the same weekday a week earlier.
SEASON_LENGTH = 7
BASELINE = f"lag_{SEASON_LENGTH}"


@dataclass(frozen=True)
class Lookback:
    """Lag offsets and rolling-mean window sizes, in rows."""

    lags: tuple[int, ...] = (1, 7, 28)
    means: tuple[int, ...] = (7, 28)

    @property
    def warm_up(self) -> int:
        """The number of preceding rows required to populate every lag."""
        return max(self.lags)

    @property
    def reach(self) -> int:
        """The maximum number of preceding rows used by any feature."""
        return max(self.lags + self.means)

    @property
    def names(self) -> list[str]:
        """The lag and rolling-mean column names, in model input order."""
        return [f"lag_{n}" for n in self.lags] + [
            f"rolling_mean_{n}" for n in self.means
        ]

    def over_rows(self, window: WindowSpec, is_integral: bool) -> dict[str, Column]:
        """Build the feature columns over a shared window, so they need one shuffle and one sort."""
        lags = [F.lag(TARGET, n).over(window) for n in self.lags]
        means = [_trailing_mean(window, n, is_integral) for n in self.means]
        return dict(zip(self.names, lags + means))

    def after(self, units: Column) -> dict[str, Column]:
        """Build the next row's features from an array of past units, ordered oldest first."""
        lags = [F.try_element_at(units, F.lit(-n)) for n in self.lags]
        return dict(
            zip(self.names, lags + [mean_of_last(units, n) for n in self.means])
        )


LOOKBACK = Lookback()


def _trailing_mean(window: WindowSpec, n: int, is_integral: bool) -> Column:
    """Average the previous ``n`` rows. Spark recomputes a sliding frame for every row, so integer
    targets use the difference of two running totals, which is exact and O(1) per row.
    """
    if not is_integral:
        return F.avg(TARGET).over(window.rowsBetween(-n, -1))
    before_row, before_frame = (
        window.rowsBetween(Window.unboundedPreceding, -k) for k in (1, n + 1)
    )
    units, n_rows = (
        total.over(before_row) - F.coalesce(total.over(before_frame), F.lit(0))
        for total in (F.sum(TARGET), F.count(TARGET))
    )
    return F.try_divide(units, n_rows)


def mean_of_last(values: Column, n: int) -> Column:
    """Return the mean of an array's last ``n`` values."""
    total = F.aggregate(last_values(values, n), F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.least(F.size(values), F.lit(n)))


def feature_names(df: DataFrame) -> list[str]:
    """Return the model input columns in order, excluding same-day units, revenue and orders."""
    demand_cols = [
        name for name in df.columns if name.startswith(("lag_", "rolling_mean_"))
    ]
    return [*demand_cols, "day_of_week", "month", "series_id"]


def with_features(
    series: DataFrame, group_cols: Sequence[str] = (), lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Add lag, rolling-mean and calendar features to every row, including warm-up rows."""
    is_integral = isinstance(series.schema[TARGET].dataType, IntegralType)
    demand_features = lookback.over_rows(by_date(*group_cols), is_integral)
    return series.withColumns(
        demand_features | calendar_features(F.col("invoice_date"))
    )


def has_full_lag_history(lookback: Lookback = LOOKBACK) -> Column:
    """Check whether a feature row has enough history for its longest lag."""
    return F.col(f"lag_{lookback.warm_up}").isNotNull()


def rows_with_full_lags(
    series: DataFrame, group_cols: Sequence[str] = (), lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Return feature rows with full lag history. Series that are too short are dropped."""
    return with_features(series, group_cols, lookback).filter(
        has_full_lag_history(lookback)
    )


def with_series_id(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up each row's ``series_id``. Stock codes missing from ``ids`` get -1."""
    id_lookup = ids.select("stock_code", "series_id")
    return df.join(id_lookup, "stock_code", "left").fillna({"series_id": -1})


def build_feature_frame(
    series: DataFrame, ids: DataFrame | None = None, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Build the training feature table from one row per product and day.

    Dates may also be timestamps or ISO strings. If ``ids`` is omitted, new series ids are assigned.
    """
    series = series.withColumn("invoice_date", F.col("invoice_date").cast("date"))
    ids = series_ids(series) if ids is None else ids
    return with_series_id(rows_with_full_lags(series, lookback=lookback), ids)


def features_from_latest_rows(
    latest: DataFrame, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Build each product's next-day features from the output of ``latest_rows``."""
    next_date = F.date_add(F.element_at("days.invoice_date", -1), 1)
    features = {
        "next_date": next_date,
        **lookback.after(F.col(f"days.{TARGET}")),
        **calendar_features(next_date),
    }
    return (
        latest.filter(F.size("days") >= lookback.warm_up)
        .withColumns(features)
        .drop("days")
    )


def next_day_features(series: DataFrame, lookback: Lookback = LOOKBACK) -> DataFrame:
    """Build features for the day after the last row of each series with enough history."""
    return features_from_latest_rows(latest_rows(series, lookback.reach), lookback)


def fill_calendar(series: DataFrame) -> DataFrame:
    """Fill date gaps within each series with zero-unit rows flagged ``was_missing``."""
    days_to_next = F.datediff(F.lead("invoice_date").over(by_date()), "invoice_date")
    is_missing = F.col("offset") > 0
    return (
        series.withColumn("gap", F.coalesce(days_to_next - 1, F.lit(0)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "stock_code",
            F.date_add("invoice_date", "offset").alias("invoice_date"),
            F.when(is_missing, 0).otherwise(F.col(TARGET)).alias(TARGET),
            is_missing.alias("was_missing"),
        )
    )
