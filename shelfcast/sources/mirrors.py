"""Parse mirror files (one full CSV document per row) into records and fields inside the JVM.

Spark's CSV reader would be simpler, but it applies one header to all files and silently repairs
unclosed quotes. Here each file has its own schema, and malformed files must be detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_time
from shelfcast.functions.values import parse_decimal
from shelfcast.schemas import LINE_TYPES
from shelfcast.sources.headers import (
    colliding_columns,
    extra_headers,
    given_columns,
    missing_columns,
)
from shelfcast.storage.scratch import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
BARE_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n|\z))*+'
FIELD = f"(?>{QUOTED_FIELD}|{BARE_FIELD})"
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\r?\z)"


def _split_fields(record: Column) -> Column:
    """Split a well-formed CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def mirror_rows(mirrors: DataFrame) -> DataFrame:
    """Parse CSV files into sheet rows, with the header as row 1.

    A file that is empty, has an unclosed quote or has inconsistent field counts produces at least
    one row with null ``headers``.
    """
    content = F.col("content")
    is_well_formed = content.rlike(rf"\A(?:(?!\z){RECORD})++\z")
    records = F.when(
        is_well_formed, F.regexp_extract_all(content, F.lit(rf"\G(?!\z){RECORD}"))
    )
    field_count_matches = F.size("fields") == F.size("headers")
    return (
        mirrors.select("delivery_id", records.alias("records"))
        .withColumn("headers", _split_fields(F.get("records", 0)))
        .withColumn("given", given_columns(F.col("headers")))
        .select("*", F.posexplode_outer("records").alias("index", "record"))
        .withColumn("fields", _split_fields(F.col("record")))
        .select(
            "delivery_id",
            F.lit(None).cast("string").alias("sheet_name"),
            (F.col("index") + 1).alias("row_no"),
            F.when(field_count_matches, F.col("headers")).alias("headers"),
            F.when(field_count_matches & (F.col("index") > 0), F.col("fields")).alias(
                "cells"
            ),
            F.lit(None).cast("array<boolean>").alias("is_number"),
            "given",
        )
    )


def check_headers(mirrors: DataFrame) -> DataFrame:
    """Report the missing, colliding and extra columns in each file's header record."""
    content = F.col("content")
    header_pattern = rf"\A(?!\z){RECORD}"
    record = F.when(
        content.rlike(header_pattern), F.regexp_extract(content, header_pattern, 1)
    )
    headers, given = F.col("headers"), F.col("given")
    return (
        mirrors.select("delivery_id", record.alias("record"))
        .withColumn("headers", F.coalesce(_split_fields(F.col("record")), F.array()))
        .withColumn("given", given_columns(headers))
        .select(
            "delivery_id",
            missing_columns(given).alias("missing_columns"),
            colliding_columns(given).alias("colliding_columns"),
            extra_headers(headers, given).alias("extra_headers"),
        )
        .withColumn(
            "accepted", F.size("missing_columns") + F.size("colliding_columns") == 0
        )
    )


def unparsable_fields(mirrors: DataFrame) -> DataFrame:
    """Return every unparsable timestamp and number in the well-formed files, with its position."""

    def expects_type(dtype: str, index: Column) -> Column:
        return F.get("given", index).isin(
            [name for name in LINE_TYPES if LINE_TYPES[name] == dtype]
        )

    def validate_field(value: Column, index: Column) -> Column:
        expected = F.when(
            expects_type("timestamp_ntz", index) & parse_time(value).isNull(), "time"
        ).when(expects_type("double", index) & parse_decimal(value).isNull(), "number")
        return F.struct(
            (index + 1).alias("field_no"),
            F.get("headers", index).alias("header"),
            value.alias("bad_value"),
            F.when(value != "", expected).alias("expected"),
        )

    invalid_fields = F.filter(
        F.transform("cells", validate_field), lambda field: field.expected.isNotNull()
    )
    errors_df = materialize(
        mirror_rows(mirrors)
        .select(
            "delivery_id",
            F.isnull("headers").alias("malformed"),
            (F.col("row_no") - 1).cast("bigint").alias("record_no"),
            F.inline_outer(invalid_fields),
        )
        .filter(F.col("malformed") | F.col("expected").isNotNull())
    )
    malformed_ids = errors_df.filter("malformed").select("delivery_id").distinct()
    return errors_df.drop("malformed").join(malformed_ids, "delivery_id", "left_anti")
