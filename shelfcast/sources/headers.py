"""Map source headers to the canonical invoice line schema."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from shelfcast.functions.dates import parse_time
from shelfcast.functions.values import nan_as_null
from shelfcast.schemas import LINE_COLUMNS, LINE_TYPES, REQUIRED_COLUMNS

# Maps each source header to its canonical column name.
SOURCE_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Customer_ID": "customer_id",
    "Country": "country",
}

# Canonical names are also accepted as headers. Matching is case-sensitive.
KNOWN_HEADERS = SOURCE_HEADERS | {name: name for name in LINE_COLUMNS}


class HeaderError(ValueError):
    """Raised when a required column is missing or several headers map to the same column."""


def given_columns(headers: Column) -> Column:
    """Map an array of headers to canonical column names, with null for unknown headers."""
    header_map = F.from_json(F.lit(json.dumps(KNOWN_HEADERS)), "map<string, string>")
    return F.transform(headers, lambda header: F.try_element_at(header_map, header))


def missing_columns(given: Column) -> Column:
    """Return a sorted array of the required columns missing from ``given``."""
    return F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), given)


def colliding_columns(given: Column) -> Column:
    """Return a sorted array of the columns that appear more than once in ``given``."""
    duplicates = F.filter(
        given, lambda column, index: F.array_position(given, column) <= index
    )
    return F.sort_array(F.array_distinct(duplicates))


def extra_headers(headers: Column, given: Column) -> Column:
    """Return a sorted array of the distinct headers that do not map to a canonical column."""
    unmapped = F.filter(headers, lambda _, index: F.isnull(F.get(given, index)))
    return F.sort_array(F.array_distinct(unmapped))


def normalise(df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Normalise invoice lines to the eight canonical columns, followed by any extra columns.

    Missing or colliding columns raise ``HeaderError`` immediately; a value that cannot be
    converted fails the job that reads it. Missing optional columns and NaN become null. An
    integer quantity is cast to bigint; other types keep their fractional part. ``time_format``
    is a Spark datetime pattern for timestamps that are neither ISO nor ``M/d/yyyy H:mm``.
    """
    names = [SOURCE_HEADERS.get(header, header) for header in df.columns]
    _require_line_columns(names)
    # Spark resolves column names case-insensitively, so reference the columns by position.
    positional_df = nan_as_null(
        df.toDF(*[f"_{position}" for position in range(len(names))])
    )
    columns = {name: F.lit(None).cast(dtype) for name, dtype in LINE_TYPES.items()}
    for name, field in zip(names, positional_df.schema):
        value = F.col(field.name)
        is_known = name in LINE_TYPES
        columns[name] = (
            _convert_column(name, value, field.dataType, time_format)
            if is_known
            else value
        )
    return positional_df.select(*[value.alias(name) for name, value in columns.items()])


def _require_line_columns(names: Sequence[str]) -> None:
    counts = Counter(names)
    if missing := sorted(name for name in REQUIRED_COLUMNS if not counts[name]):
        raise HeaderError(f"the lines lack required columns: {', '.join(missing)}")
    if colliding := sorted(name for name in LINE_COLUMNS if counts[name] > 1):
        raise HeaderError(
            f"several headers give the same column: {', '.join(colliding)}"
        )


def _convert_column(
    name: str, value: Column, source_type: DataType, time_format: str | None
) -> Column:
    target_type = LINE_TYPES[name]
    if name == "quantity" and isinstance(source_type, IntegralType):
        return value.cast("bigint")
    if target_type == "string" and isinstance(source_type, FractionalType):
        # An ID stored as 536365.0 must still match "536365".
        as_integer = value.try_cast("bigint")
        return F.when(as_integer == value, as_integer.cast("string")).otherwise(
            value.cast("string")
        )
    if target_type == "string" or not isinstance(source_type, StringType):
        return value.cast(target_type)

    if target_type == "double":
        parsed = value.try_cast(target_type)
    elif time_format:
        parsed = F.to_timestamp_ntz(value, F.lit(time_format))
    else:
        parsed = F.coalesce(value.try_cast(target_type), parse_time(value))
    parse_error = F.raise_error(F.concat(F.lit(f"cannot read {name} from: "), value))
    validated = F.when(value != "", F.coalesce(parsed, parse_error))
    return F.nanvl(validated, F.lit(None)) if target_type == "double" else validated
