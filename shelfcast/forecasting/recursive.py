"""Recursive multi-step forecasting, which feeds each prediction back in as history.

Each series is one row holding its recent ``history`` and its forecast dates in ``ahead``. All
series advance one step at a time together, so the steps need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.model import Bundle, Forecaster
from shelfcast.functions.dates import calendar_features
from shelfcast.operators.features import LOOKBACK, SEASON_LENGTH, with_series_id
from shelfcast.operators.series import (
    TARGET,
    collect_in_date_order,
    last_values,
    latest_rows,
)
from shelfcast.operators.splits import HOLDOUT_DAYS, last_date, split_sizes_per_series
from shelfcast.storage.scratch import materialize

# Each step deepens the query plan, so the lineage is truncated after this many steps.
STEPS_PER_CHECKPOINT = 7

# A weekday's sale probability is its fraction of days with a sale over this many recent weeks.
SALE_PROBABILITY_WEEKS = 8


def forecast_holdout(bundle: Bundle, series: DataFrame) -> DataFrame:
    """Return multi-step predictions for the test rows of all series that also have train rows.

    Test actuals never leak into features. The ``baseline`` repeats the last week before the cutoff.
    """
    n_test = F.col("n_test").cast("int")
    units = F.col(f"days.{TARGET}")
    initial_state = (
        split_sizes_per_series(series, collect_in_date_order().alias("days"))
        .filter((F.col("n_train") > 0) & (n_test > 0))
        .select(
            "stock_code",
            F.slice(units, -n_test - LOOKBACK.reach, LOOKBACK.reach).alias("known"),
            F.slice("days.invoice_date", -n_test, n_test).alias("ahead"),
            F.slice(units, -n_test, n_test).alias("actuals"),
        )
    )
    return _forecast_recursively(bundle, initial_state, HOLDOUT_DAYS).select(
        "stock_code",
        F.col("forecast_date").alias("invoice_date"),
        "horizon",
        F.element_at("actuals", F.col("horizon")).alias(TARGET),
        "baseline",
        "prediction",
    )


def forecast_ahead(
    bundle: Bundle, series: DataFrame, n_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast each series' expected daily units for ``n_days`` after the table's last date.

    A series has no row for a day without sales, so the model only predicts ``units_if_sold``. The
    ``prediction`` is that times the weekday's ``sale_chance``, and the ``baseline`` is scaled the
    same way. A series too short for the features is left-padded with its own mean.
    """
    units = F.col(f"days.{TARGET}").cast("array<double>")
    end_date = F.col("end")
    mean = F.aggregate(units, F.lit(0.0), lambda acc, x: acc + x) / F.size(units)
    padded_units = F.concat(F.array_repeat(mean, LOOKBACK.reach), units)
    initial_state = (
        latest_rows(series, max(LOOKBACK.reach, 7 * SALE_PROBABILITY_WEEKS + 1))
        .withColumn("end", last_date(series))
        .withColumn(
            "ahead", F.sequence(F.date_add(end_date, 1), F.date_add(end_date, n_days))
        )
        .select(
            "stock_code",
            "ahead",
            last_values(padded_units, LOOKBACK.reach).alias("known"),
            F.transform("ahead", _sale_probability).alias("chances"),
        )
    )
    sale_probability = F.element_at("chances", F.col("horizon"))
    return _forecast_recursively(bundle, initial_state, n_days).select(
        "stock_code",
        "forecast_date",
        "horizon",
        (sale_probability * F.col("baseline")).alias("baseline"),
        (sale_probability * F.col("prediction")).alias("prediction"),
        sale_probability.alias("sale_chance"),
        F.col("prediction").alias("units_if_sold"),
    )


def _sale_probability(day: Column) -> Column:
    """Return the fraction of recent same-weekday dates with a sale, since the series began."""
    sale_dates = F.col("days.invoice_date")
    end_date = F.col("end")
    recent_dates = F.sequence(
        F.greatest(sale_dates[0], F.date_sub(end_date, 7 * SALE_PROBABILITY_WEEKS - 1)),
        end_date,
    )
    same_weekday_dates = F.filter(
        recent_dates, lambda date: F.weekday(date) == F.weekday(day)
    )
    sale_rates = [
        F.try_divide(F.size(F.array_intersect(dates, sale_dates)), F.size(dates))
        for dates in (same_weekday_dates, recent_dates)
    ]
    return F.coalesce(*sale_rates)


def _forecast_recursively(
    bundle: Bundle, initial_state: DataFrame, n_steps: int
) -> DataFrame:
    """Forecast from each series' last ``known`` units, returning one row per series and date."""
    state = with_series_id(initial_state, bundle.series_ids).withColumn(
        "history", F.col("known").cast("array<double>")
    )
    for step in range(n_steps):
        if step % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
        state = _advance(bundle.forecaster, state, step)

    index = F.col("index")
    return state.select(
        "*", F.posexplode("ahead").alias("index", "forecast_date")
    ).withColumns(
        {
            "horizon": index + 1,
            "baseline": F.element_at("known", index % SEASON_LENGTH - SEASON_LENGTH),
            "prediction": F.get("history", LOOKBACK.reach + index),
        }
    )


def _advance(forecaster: Forecaster, state: DataFrame, step: int) -> DataFrame:
    # A series with a shorter horizon repeats its last date; those predictions are never read.
    forecast_date = F.get("ahead", F.least(F.lit(step), F.size("ahead") - 1))
    features = {**LOOKBACK.after(F.col("history")), **calendar_features(forecast_date)}
    return (
        forecaster.predict(state.withColumns(features))
        .withColumn("history", F.array_append("history", F.col("prediction")))
        .select(*state.columns)
    )
