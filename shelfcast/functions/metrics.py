"""Forecast error metrics, pooled over rows and never averaged from per-series errors."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Ratio = TypeVar("Ratio", Column, float)


def absolute_error(forecast_col: str, actual_col: str = "units_sold") -> Column:
    """Return the absolute difference between a row's forecast and its actual."""
    return F.abs(F.col(actual_col).cast("double") - F.col(forecast_col))


def mae(forecast_col: str, actual_col: str = "units_sold") -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return F.avg(absolute_error(forecast_col, actual_col))


def rmse(forecast_col: str, actual_col: str = "units_sold") -> Column:
    """Return the root mean squared error as an aggregate expression."""
    error = absolute_error(forecast_col, actual_col)
    return F.sqrt(F.avg(error * error))


def gain_pct(error: Column, reference_error: Column) -> Column:
    """Return the percentage reduction from a reference error, or 0 if the reference error is 0.

    The order of operations is part of the promotion rule: in double precision, 9.9 is a full 1%
    gain over 10, while 2.97 falls just short against 3.
    """
    return F.when(reference_error == 0, 0.0).otherwise(
        _reduction_pct(F.try_divide(error, reference_error))
    )


def scalar_gain_pct(error: float, reference_error: float) -> float:
    """Compute ``gain_pct`` for two Python floats."""
    return _reduction_pct(error / reference_error) if reference_error else 0.0


def _reduction_pct(ratio: Ratio) -> Ratio:
    return 100 * (1 - ratio)
