"""Slow, simple reference readers for source files, written independently to verify the Spark ones."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree

from shelfcast.schemas import LINE_COLUMNS, REQUIRED_COLUMNS
from shelfcast.sources.headers import SOURCE_HEADERS

HEADER_TO_COLUMN = {**SOURCE_HEADERS, **{name: name for name in LINE_COLUMNS}}


def read_csv_sheets(content):
    """Parse a CSV into ``{sheet name: {row number: {position: value}}}``, or None if unreadable."""
    try:
        records = list(csv.reader(io.StringIO(content or "", newline=""), strict=True))
    except csv.Error:
        return None
    if len({len(record) for record in records}) != 1:
        return None
    return {
        None: {
            row_no: dict(enumerate(record)) for row_no, record in enumerate(records, 1)
        }
    }


def read_workbook_sheets(content):
    """Parse a zip's first workbook into the ``read_csv_sheets`` format. Numeric cells are floats."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        workbook_name = [name for name in archive.namelist() if name.endswith(".xlsx")][
            0
        ]
        workbook = zipfile.ZipFile(archive.open(workbook_name))
    except (zipfile.BadZipFile, IndexError):
        return None
    parts = {
        name: ElementTree.fromstring(workbook.read(name))
        for name in workbook.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    converters = {
        None: float,
        "inlineStr": str,
        "s": lambda index: shared_strings[int(index)],
    }

    sheets = {}
    for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet"):
        (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
        rows = {
            int(row.get("r")): {
                cell.get("r").rstrip("0123456789"): converters[cell.get("t")](
                    "".join(cell.itertext())
                )
                for cell in row
            }
            for row in parts[f"xl/{targets[rel_id]}"].findall(".//{*}row")
        }
        sheets[sheet.get("name")] = {
            row_no: row for row_no, row in rows.items() if set(row.values()) - {""}
        }
    return sheets


def parse_cell(column, value):
    """Convert a cell value to its line column's type. Raise ValueError if it cannot be parsed."""
    if value in (None, ""):
        return None
    if column == "invoice_ts" and isinstance(value, float):
        return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
    if column == "invoice_ts":
        return datetime.strptime(
            value, "%m/%d/%Y %H:%M" if "/" in value else "%Y-%m-%d %H:%M:%S"
        )
    if column in ("quantity", "price", "customer_id"):
        if isinstance(value, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            raise ValueError(value)
        return float(value)
    return value if isinstance(value, str) else str(int(value))


def load(sheets, columns=LINE_COLUMNS):
    """Return a delivery's load status and its lines as ``(sheet name, row number, *columns)``."""
    if sheets is None:
        return "unreadable", []
    headers_by_sheet = {
        name: {
            pos: header
            for pos, header in rows.get(1, {}).items()
            if HEADER_TO_COLUMN.get(header) in columns
        }
        for name, rows in sheets.items()
    }
    used_headers = {
        header for headers in headers_by_sheet.values() for header in headers.values()
    }
    mapped_columns = {HEADER_TO_COLUMN[header] for header in used_headers}
    has_duplicates = any(
        len(set(headers.values())) < len(headers)
        for headers in headers_by_sheet.values()
    )
    if (
        has_duplicates
        or len(mapped_columns) < len(used_headers)
        or not mapped_columns >= set(REQUIRED_COLUMNS)
    ):
        return "bad_headers", []

    lines = []
    for name, rows in sheets.items():
        positions = {
            HEADER_TO_COLUMN[header]: pos
            for pos, header in headers_by_sheet[name].items()
        }
        for row_no in rows.keys() - {1}:
            try:
                values = [
                    parse_cell(column, rows[row_no].get(positions.get(column)))
                    for column in columns
                ]
            except ValueError:
                return "bad_values", []
            lines.append((name, row_no, *values))
    return "loaded", lines
