"""Parse rows of string cells into typed invoice lines and validate each delivery.

CSV files and workbooks both arrive as sheet rows: ``SHEET_ROW_SCHEMA`` plus ``given``, which
holds the canonical column name for each cell. There are three row types:

* a data row has ``cells``;
* a header row, one per sheet, has only ``headers``;
* a row with neither marks the file as unreadable.

Each delivery is accepted or rejected as a whole.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_time, parse_timestamp_strict, serial_time
from shelfcast.functions.values import parse_decimal
from shelfcast.operators.broadcasts import broadcast_if_small
from shelfcast.schemas import LINE_COLUMNS, LINE_TYPES
from shelfcast.sources.headers import colliding_columns, given_columns, missing_columns
from shelfcast.storage.scratch import materialize, materialize_as_parquet

SHEET_ROW_SCHEMA = (
    "delivery_id bigint, sheet_name string, row_no int, "
    "headers array<string>, cells array<string>, is_number array<boolean>"
)

LOADED = "loaded"
UNREADABLE = "unreadable"
BAD_HEADERS = "bad_headers"
BAD_VALUES = "bad_values"


@dataclass(frozen=True)
class Deliveries:
    """Lines from the accepted deliveries, and a ledger of every delivery's load status."""

    lines: DataFrame
    ledger: DataFrame


def load_deliveries(
    rows: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    time_format: str | None = None,
) -> Deliveries:
    """Parse and validate sheet rows. Headers and values outside ``columns`` are ignored.

    ``time_format`` is a Spark datetime pattern for timestamp strings in neither default format.
    The ledger records each delivery's ``status`` and, unless that is 'loaded', a ``reason``.
    """
    typed_df = materialize_as_parquet(_typed_rows(rows, columns, time_format))
    ledger = materialize(_ledger(typed_df, columns))
    rejected_ids = broadcast_if_small(
        ledger.filter(F.col("status") != LOADED).select("delivery_id")
    )
    lines = typed_df.filter("is_line").join(rejected_ids, "delivery_id", "left_anti")
    return Deliveries(
        lines.select("delivery_id", "sheet_name", "row_no", *columns), ledger
    )


def cell_for_column(column: str, array_column: str) -> Column:
    """Return a canonical column's element of a per-cell array, or null if its header is missing."""
    return F.get(array_column, (F.array_position("given", column) - 1).cast("int"))


def ledger_entry(status: str, reason: Column) -> Column:
    """Build the ``status`` and ``reason`` struct for a delivery's ledger entry."""
    return F.struct(
        F.lit(status).alias("status"), reason.cast("string").alias("reason")
    )


def format_reason(template: str, names_column: str) -> Column:
    """Format a rejection reason with the sorted, comma-separated names from an array column."""
    return F.format_string(template, F.array_join(F.sort_array(names_column), ", "))


def _parse_value(column: str, time_format: str | None) -> Column:
    text = F.col(column)
    match LINE_TYPES[column]:
        case "double":
            return parse_decimal(text)
        case "timestamp_ntz":
            from_serial = serial_time(text.try_cast("double"))
            from_text = (
                parse_timestamp_strict(text, time_format)
                if time_format
                else parse_time(text)
            )
            return F.when(F.col("time_is_number"), from_serial).otherwise(from_text)
    return text


def _typed_rows(
    rows: DataFrame, columns: Sequence[str], time_format: str | None
) -> DataFrame:
    raw_df = rows.select(
        "delivery_id",
        "sheet_name",
        "row_no",
        F.col("cells").isNotNull().alias("is_line"),
        F.when(F.isnull("cells"), F.col("headers")).alias("headers"),
        cell_for_column("invoice_ts", "is_number").alias("time_is_number"),
        *[cell_for_column(column, "cells").alias(column) for column in columns],
    ).withColumns({column: F.nullif(column, F.lit("")) for column in columns})

    parsed_names = {
        column: f"parsed_{column}"
        for column in columns
        if LINE_TYPES[column] != "string"
    }
    unparsable = [
        F.col(raw).isNotNull() & F.isnull(parsed)
        for raw, parsed in parsed_names.items()
    ]
    parse_exprs = {
        parsed: _parse_value(raw, time_format) for raw, parsed in parsed_names.items()
    }
    return raw_df.withColumns(parse_exprs).select(
        "delivery_id",
        "sheet_name",
        "row_no",
        "is_line",
        "headers",
        reduce(or_, unparsable).alias("has_bad_value"),
        *[F.col(parsed_names.get(column, column)).alias(column) for column in columns],
    )


def _ledger(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive each delivery's status from header and invalid rows; valid lines are not shuffled."""
    sheet_headers = F.col("sheets")
    all_headers = F.array_distinct(F.flatten("sheets"))
    # A column may appear only once per sheet and must use the same header across sheets.
    given = F.transform(F.array_append(sheet_headers, all_headers), given_columns)
    collisions = F.transform(given, colliding_columns)
    validation_df = (
        typed_df.filter(~F.col("is_line") | F.col("has_bad_value"))
        .groupBy("delivery_id")
        .agg(
            F.bool_or(~F.col("is_line") & F.isnull("headers")).alias("unreadable"),
            F.collect_set("headers").alias("sheets"),
            F.count_if("has_bad_value").alias("bad_rows"),
        )
        .withColumns(
            {
                "missing": missing_columns(given_columns(all_headers)),
                "colliding": F.array_intersect(
                    F.flatten(collisions), F.lit(list(columns))
                ),
            }
        )
    )
    load_status = (
        F.when(
            F.col("unreadable"),
            ledger_entry(UNREADABLE, F.lit("the file is empty or malformed")),
        )
        .when(
            F.size("missing") > 0,
            ledger_entry(BAD_HEADERS, format_reason("no header for %s", "missing")),
        )
        .when(
            F.size("colliding") > 0,
            ledger_entry(
                BAD_HEADERS, format_reason("several headers for %s", "colliding")
            ),
        )
        .when(
            F.col("bad_rows") > 0,
            ledger_entry(
                BAD_VALUES,
                F.format_string("%d row(s) with a bad time or number", "bad_rows"),
            ),
        )
        .otherwise(ledger_entry(LOADED, F.lit(None)))
    )
    return validation_df.select("delivery_id", load_status.alias("fate")).select(
        "delivery_id", "fate.*"
    )
