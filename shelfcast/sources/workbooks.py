"""Parse zipped workbooks in parallel. Each archive is parsed once, by a single task."""

import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import Any
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schemas import LINE_COLUMNS
from shelfcast.sources.headers import KNOWN_HEADERS
from shelfcast.sources.sheets import SHEET_ROW_SCHEMA
from shelfcast.sources.xlsx import SheetRow, read_sheets

ROWS_PER_BATCH = 10_000

# Exceptions raised when reading a truncated, encrypted or corrupt archive.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def workbook_rows(archives: DataFrame) -> DataFrame:
    """Parse all sheets of the first workbook in each archive into sheet rows."""
    schema = StructType.fromDDL(SHEET_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"delivery_id": delivery_id, **row}
            for batch in batches
            for delivery_id, content in zip(
                batch["delivery_id"].to_pylist(), batch["content"]
            )
            for row in _archive_rows(content.as_py() or b"")
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    rows = archives.select("delivery_id", "content").mapInArrow(parse_batches, schema)
    return rows.withColumn("given", F.lit(list(LINE_COLUMNS)))


def _archive_rows(content: bytes) -> Iterator[dict[str, Any]]:
    # Emit an empty header row so the archive appears in the ledger even if its sheets are empty.
    yield {"headers": []}
    try:
        for sheet_name, rows in read_sheets(content):
            yield from ({"sheet_name": sheet_name, **row} for row in _line_cells(rows))
    except CORRUPT_FILE_ERRORS:
        # This marker row rejects the delivery, including any rows emitted before the error.
        yield {"headers": None}


def _line_cells(rows: Iterator[SheetRow]) -> Iterator[dict[str, Any]]:
    """Yield a sheet's header row, then each data row projected onto ``LINE_COLUMNS``."""
    column_indices = []
    for row in rows:
        if row.row_no == 1:
            index_by_column = {
                KNOWN_HEADERS.get(header): i for i, header in enumerate(row.cells)
            }
            column_indices = [index_by_column.get(column) for column in LINE_COLUMNS]
            yield {"row_no": 1, "headers": [cell or "" for cell in row.cells]}
        else:
            cells, is_number = dict(enumerate(row.cells)), dict(
                enumerate(row.is_number)
            )
            yield {
                "row_no": row.row_no,
                "cells": [cells.get(index) for index in column_indices],
                "is_number": [is_number.get(index) for index in column_indices],
            }
