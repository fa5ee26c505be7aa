"""Builders for small test inputs. All products, customers and files are synthetic."""

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = date(2024, 1, 1)

LINE_FIELDS = {
    "invoice": pa.string(),
    "stock_code": pa.string(),
    "description": pa.string(),
    "quantity": pa.int64(),
    "invoice_ts": pa.timestamp("us"),
    "price": pa.float64(),
    "customer_id": pa.float64(),
    "country": pa.string(),
}
RECORD_FIELDS = {
    "model_key": pa.string(),
    "report": pa.string(),
    "model_path": pa.string(),
}
FILE_FIELDS = {"delivery_id": pa.int64(), "file_name": pa.string()}
DAY_FIELDS = {"stock_code": pa.string(), "invoice_date": pa.date32()}
TABLE_FIELDS = {
    "invoice_lines": LINE_FIELDS,
    "line_batches": {
        "batch_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        **LINE_FIELDS,
        "quantity": pa.float64(),
    },
    "mirror_files": {**FILE_FIELDS, "content": pa.string()},
    "workbook_archives": {**FILE_FIELDS, "content": pa.binary()},
    "daily_demand": {**DAY_FIELDS, "units_sold": pa.int64()},
    "forecast_log": {
        "eval_id": pa.int64(),
        **DAY_FIELDS,
        "prediction": pa.float64(),
        "champion_prediction": pa.float64(),
    },
    "challenger_reports": {"run_id": pa.int64(), **RECORD_FIELDS},
    "champion_records": RECORD_FIELDS,
    "quality_rules": {
        "rule_id": pa.int64(),
        "relation_name": pa.string(),
        "rule_kind": pa.string(),
        "column_names": pa.list_(pa.string()),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
        "is_inclusive": pa.bool_(),
    },
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def moment(day_offset: int, hour: int = 12) -> datetime:
    return datetime.combine(day(day_offset), datetime.min.time()) + timedelta(
        hours=hour
    )


def line(**overrides) -> dict:
    """Build a valid sale line and apply the given field overrides."""
    return {
        "invoice": "500001",
        "stock_code": "10001",
        "description": "JUG",
        "quantity": 2,
        "invoice_ts": moment(0),
        "price": 1.5,
        "customer_id": 7.0,
        "country": "Ostrelia",
        **overrides,
    }


def batch_line(batch_id: int, **overrides) -> dict:
    return line(**{"batch_id": batch_id, "received_at": moment(100), **overrides})


def series(
    stock_code: str, units: Iterable[int], every: int = 1, start: int = 0
) -> list[tuple]:
    """Build daily demand rows for one stock code."""
    return [
        (stock_code, day(start + index * every), value)
        for index, value in enumerate(units)
    ]


def seasonal_demand(n_series: int, n_days: int, seed: int = 1) -> list[tuple]:
    """Generate noisy demand series with weekly seasonality and different base levels."""
    rng = random.Random(seed)
    rows = []
    for series_index in range(n_series):
        level = rng.uniform(5, 80)
        means = [
            level * (1 + 0.5 * math.sin(2 * math.pi * n / 7)) for n in range(n_days)
        ]
        units = [max(1, round(rng.gauss(mean, 1.5 * mean**0.5))) for mean in means]
        rows += series(str(10_000 + series_index), units)
    return rows


def table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema from dicts or leading values in column order."""
    fields = TABLE_FIELDS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, name: str, rows: Iterable[Mapping | Sequence]):
    return spark.createDataFrame(table(name, rows))


def add_files(folder: Path, **tables: Iterable | pa.Table) -> str:
    """Append one Parquet file to each named table under `folder` and return the folder path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = rows if isinstance(rows, pa.Table) else table(name, rows)
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def delivery_rows(contents: Iterable[str | bytes | None]) -> list[tuple]:
    """Build one row per delivered file, with delivery IDs starting at 1."""
    return [
        (number, f"file-{number}", content)
        for number, content in enumerate(contents, 1)
    ]


class RawCell(str):
    """Raw XML attributes and content for a cell that cannot be expressed as a plain value."""


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an .xlsx file. Sheet files are numbered in reverse so readers cannot rely on names."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    }
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
    for position, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - position}.xml"
        body = "".join(
            _row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
        )
        parts[f"xl/{part}"] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" r:id="r{position}"/>'
        rels_xml += f'<Relationship Id="r{position}" Type="{rels_ns}/worksheet" Target="{part}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f"{rels_xml}</Relationships>"
    )
    return make_zip(parts)


def _row_xml(row_number: int, values: Sequence) -> str:
    cells = ""
    for position, value in enumerate(values):
        address = f"{'A' * (position // 26)}{chr(ord('A') + position % 26)}{row_number}"
        if isinstance(value, RawCell):
            cells += f'<c r="{address}" {value}</c>'
        elif isinstance(value, str):
            cells += (
                f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif value is not None:
            cells += f'<c r="{address}"><v>{value}</v></c>'
    return f'<row r="{row_number}">{cells}</row>'


def make_archive(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a ZIP archive containing one workbook."""
    return make_zip({"ledger.xlsx": make_workbook(sheets, shared_strings)})
