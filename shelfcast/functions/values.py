"""Scalar expressions for string and numeric columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode space separators (category Zs). Tabs and line breaks are not included.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing space separators.

    Plain ``trim`` leaves no-break spaces, but it is far cheaper and enough for ASCII text.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal like ``-0.5`` to a double; null for ``1e3``, ``NaN`` or padded text."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_positive(number: Column) -> Column:
    """Return whether a value is positive, excluding NaN, which Spark orders above every number."""
    return (number > 0) & ~F.isnan(number)


def is_finite(number: Column) -> Column:
    """Return whether a value is neither null, NaN nor infinite."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def clip_at_zero(number: Column) -> Column:
    """Clip a negative forecast to zero, since demand cannot be negative."""
    return F.greatest(number, F.lit(0.0))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.nanvl(F.col(f"`{name}`"), F.lit(None)) for name in float_columns}
    )
