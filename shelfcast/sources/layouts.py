"""Load CSV files whose timestamp format and extra columns vary from file to file."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_timestamp_strict
from shelfcast.functions.values import parse_decimal
from shelfcast.operators.broadcasts import broadcast_if_small
from shelfcast.schemas import LINE_COLUMNS, LINE_TYPES
from shelfcast.sources.headers import colliding_columns, given_columns, missing_columns
from shelfcast.sources.mirrors import mirror_rows
from shelfcast.sources.sheets import (
    BAD_HEADERS,
    BAD_VALUES,
    LOADED,
    UNREADABLE,
    Deliveries,
    cell_for_column,
    ledger_entry,
    format_reason,
)
from shelfcast.storage.scratch import materialize, materialize_as_parquet

TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "d/M/yyyy H:mm")
FIXED_COLUMNS = ("delivery_id", "record_no", *LINE_COLUMNS, "time_format")

# Maximum number of extra headers promoted to top-level columns. The rest stay in a map column.
MAX_EXTRA_COLUMNS = 100
OTHER_COLUMNS = "other_columns"
SAFE_NAME_PATTERN = r"\A[A-Za-z][\w .-]{0,99}\z"


def load_layouts(
    mirrors: DataFrame, time_formats: Sequence[str] = TIME_FORMATS
) -> Deliveries:
    """Load typed lines from the valid files, keeping extra fields in the ``other_columns`` map.

    A file's ``time_format`` is the first Spark datetime pattern that parses all its timestamps.
    """
    records = materialize_as_parquet(_parse_records(mirror_rows(mirrors), time_formats))
    ledger = materialize(_ledger(records, time_formats))
    loaded = ledger.filter(F.col("status") == LOADED).select(
        "delivery_id", "time_format"
    )
    format_position = F.array_position(
        F.lit(list(time_formats)), F.col("time_format")
    ).cast("int")
    lines = (
        records.filter("record_no > 0")
        .join(broadcast_if_small(loaded), "delivery_id")
        .withColumn("invoice_ts", F.element_at("times", format_position))
    )
    return Deliveries(
        lines.select(*FIXED_COLUMNS, OTHER_COLUMNS), ledger.drop("time_format")
    )


def expand_extra_columns(lines: DataFrame) -> DataFrame:
    """Promote the most frequent extra headers to top-level columns, null where a file lacks them.

    Spark column names are case-insensitive, so only one case variant of a header is promoted.
    """
    headers_df = lines.select(F.explode(F.map_keys(OTHER_COLUMNS)).alias("header"))
    counts = (
        headers_df.groupBy("header")
        .count()
        .filter(F.col("header").rlike(SAFE_NAME_PATTERN))
    )
    headers_by_lowercase = dict.fromkeys(lines.columns)
    for header, _ in counts.orderBy(F.desc("count"), "header").take(MAX_EXTRA_COLUMNS):
        headers_by_lowercase.setdefault(header.lower(), header)
    promoted = sorted(filter(None, headers_by_lowercase.values()))
    return lines.select(
        *FIXED_COLUMNS,
        *[F.col(OTHER_COLUMNS)[header].alias(header) for header in promoted],
        F.map_filter(OTHER_COLUMNS, lambda header, _: ~header.isin(promoted)).alias(
            OTHER_COLUMNS
        ),
    )


def list_extras(wide_df: DataFrame) -> DataFrame:
    """Collapse each expanded line's non-null extra fields into a sorted ``header=value`` array."""
    promoted = [
        name for name in wide_df.columns if name not in (*FIXED_COLUMNS, OTHER_COLUMNS)
    ]
    column_entries = F.array(
        *[F.concat(F.lit(f"{name}="), F.col(f"`{name}`")) for name in promoted]
    )
    map_entries = F.transform(
        F.map_entries(OTHER_COLUMNS),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    extras = F.sort_array(F.array_compact(F.concat(column_entries, map_entries)))
    return wide_df.select(*FIXED_COLUMNS, extras.alias("extras"))


def _parse_records(rows: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Parse each record's numbers, and its timestamp in every format. The header is record 0."""

    def is_extra(field: Column, index: Column) -> Column:
        # Files with duplicate headers are rejected later, but map keys must be unique here.
        is_first = F.array_position("headers", field["headers"]) == index + 1
        return F.isnull(F.get("given", index)) & (field["cells"] != "") & is_first

    extra_fields = F.filter(F.arrays_zip("headers", "cells"), is_extra)
    raw_df = rows.select(
        "delivery_id",
        (F.col("row_no") - 1).cast("bigint").alias("record_no"),
        F.isnull("headers").alias("is_malformed"),
        F.when(F.col("row_no") == 1, F.col("headers")).alias("header_row"),
        *[
            F.nullif(cell_for_column(column, "cells"), F.lit("")).alias(column)
            for column in LINE_COLUMNS
        ],
        F.map_from_entries(extra_fields).alias(OTHER_COLUMNS),
    )
    numbers = {
        name: parse_decimal(F.col(name))
        for name, dtype in LINE_TYPES.items()
        if dtype == "double"
    }
    unparsable = [
        F.col(name).isNotNull() & number.isNull() for name, number in numbers.items()
    ]
    times = F.array(
        *[
            parse_timestamp_strict(F.col("invoice_ts"), pattern)
            for pattern in time_formats
        ]
    )
    return raw_df.withColumns(
        {"has_bad_number": reduce(or_, unparsable), "times": times, **numbers}
    )


def _ledger(records: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    matching_formats = [
        F.when(
            F.bool_and(F.isnull("invoice_ts") | F.col("times")[index].isNotNull()),
            pattern,
        )
        for index, pattern in enumerate(time_formats)
    ]
    given = given_columns(F.col("headers"))
    validation_df = (
        records.groupBy("delivery_id")
        .agg(
            F.bool_or("is_malformed").alias("is_malformed"),
            F.first("header_row", ignorenulls=True).alias("headers"),
            F.count_if("has_bad_number").alias("bad_rows"),
            F.coalesce(*matching_formats).alias("time_format"),
        )
        .withColumns(
            {"missing": missing_columns(given), "colliding": colliding_columns(given)}
        )
        .withColumn(
            "colliding", F.array_union("colliding", colliding_columns(F.col("headers")))
        )
    )
    bad_number_reason = F.format_string("%d row(s) with a bad number", "bad_rows")
    load_status = (
        F.when(
            F.col("is_malformed"),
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
        .when(F.col("bad_rows") > 0, ledger_entry(BAD_VALUES, bad_number_reason))
        .when(
            F.isnull("time_format"),
            ledger_entry(BAD_VALUES, F.lit("no time format fits all rows")),
        )
        .otherwise(ledger_entry(LOADED, F.lit(None)))
    )
    return validation_df.withColumn("fate", load_status).select(
        "delivery_id", "time_format", "fate.*"
    )
