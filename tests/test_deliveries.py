"""Test file ingestion jobs against pure-Python reference readers and across restarts."""

import csv
import io
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import ingest
from shelfcast.schemas import REQUIRED_COLUMNS
from shelfcast.storage import revisions
from shelfcast.storage.warehouse import RAW_TRANSACTIONS, Warehouse
from shelfcast.streaming.deliveries import stream_source_files
from tests.builders import add_files, make_archive, delivery_rows
from tests.compare import assert_rows_equal
from tests.plain_readers import (
    HEADER_TO_COLUMN,
    read_csv_sheets,
    load,
    parse_cell,
    read_workbook_sheets,
)

HEADER = ["Invoice", "StockCode", "Quantity", "InvoiceDate", "Price"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


def read_delivery_contents(folder, table_name):
    files = pq.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return dict(zip(files["delivery_id"], files["content"]))


@pytest.fixture(scope="module")
def mirrors(folder):
    return {
        delivery_id: read_csv_sheets(text)
        for delivery_id, text in read_delivery_contents(folder, "mirror_files").items()
    }


@pytest.fixture(scope="module")
def workbooks(folder):
    archives = read_delivery_contents(folder, "workbook_archives")
    return {
        delivery_id: read_workbook_sheets(content)
        for delivery_id, content in archives.items()
    }


@pytest.fixture(scope="module")
def chosen(mirrors, workbooks):
    fallbacks = {
        delivery_id: ("workbook", *load(sheets))
        for delivery_id, sheets in workbooks.items()
    }
    preferred = {
        delivery_id: ("mirror", *load(sheets))
        for delivery_id, sheets in mirrors.items()
        if sheets or delivery_id not in workbooks
    }
    return fallbacks | preferred


def test_ingest_prefers_mirror_and_falls_back_to_workbook(spark, folder, chosen):
    expected = [
        (delivery_id, source, *line[2:])
        for delivery_id, (source, _, lines) in chosen.items()
        for line in lines
    ]
    assert {row[1] for row in expected} == {"mirror", "workbook"}
    assert_rows_equal(ingest.ingest_with_fallback(spark, folder), expected)


def test_ledger_includes_every_delivery(spark, folder, chosen):
    expected = [
        (delivery_id, *outcome, len(lines))
        for delivery_id, (*outcome, lines) in chosen.items()
    ]
    assert_rows_equal(ingest.delivery_ledger(spark, folder).drop("reason"), expected)


def test_workbook_ingest_preserves_row_lineage(spark, folder, workbooks):
    expected = [
        (delivery_id, *line)
        for delivery_id, sheets in workbooks.items()
        for line in load(sheets)[1]
    ]
    assert_rows_equal(ingest.ingest_workbooks(spark, folder), expected)


def test_streaming_load_statuses_match_reference_reader(spark, folder, mirrors):
    expected = []
    for delivery_id, sheets in mirrors.items():
        status, lines = load(sheets)
        timestamps = [line[6] for line in lines if line[6]] or [None]
        expected.append(
            (delivery_id, status, len(lines), min(timestamps), max(timestamps))
        )
    assert_rows_equal(stream_source_files(spark, folder), expected)


def test_ingest_with_extra_columns_matches_reference_reader(spark, folder, mirrors):
    expected = []
    for delivery_id, sheets in mirrors.items():
        for _, row_no, *values in load(sheets)[1]:
            fields = zip(sheets[None][1].values(), sheets[None][row_no].values())
            extras = [
                f"{name}={text}"
                for name, text in fields
                if text and name not in HEADER_TO_COLUMN
            ]
            expected.append((delivery_id, row_no - 1, *values, sorted(extras)))
    assert any(row[-1] for row in expected)
    lines_df = ingest.ingest_extra_columns(spark, folder).filter(
        "time_format != 'd/M/yyyy H:mm'"
    )
    assert_rows_equal(lines_df.drop("time_format"), expected)


def test_source_parity_matches_lines_one_to_one(spark, folder, mirrors, workbooks):
    expected = []
    for delivery_id in mirrors.keys() & workbooks.keys():
        load_results = [
            load(source[delivery_id], REQUIRED_COLUMNS)
            for source in (mirrors, workbooks)
        ]
        if all(status == "loaded" for status, _ in load_results):
            left, right = (
                Counter(line[2:] for line in lines) for _, lines in load_results
            )
            row_counts = [
                counter.total() for counter in (left, right, left - right, right - left)
            ]
            expected.append((delivery_id, *row_counts, left == right))
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(ingest.source_parity(spark, folder), expected)


def test_schema_check_reports_missing_duplicate_and_extra_columns(spark, folder):
    expected = []
    for delivery_id, text in read_delivery_contents(folder, "mirror_files").items():
        try:
            headers = next(
                csv.reader(io.StringIO(text or "", newline=""), strict=True), []
            )
        except csv.Error:
            headers = []
        column_counts = Counter(
            HEADER_TO_COLUMN[header] for header in headers if header in HEADER_TO_COLUMN
        )
        missing = sorted(set(REQUIRED_COLUMNS) - column_counts.keys())
        duplicates = sorted(
            column for column, count in column_counts.items() if count > 1
        )
        extra = sorted(set(headers) - HEADER_TO_COLUMN.keys())
        expected.append(
            (delivery_id, missing, duplicates, extra, not missing and not duplicates)
        )
    assert_rows_equal(ingest.source_schema_check(spark, folder), expected)


def test_reports_locations_of_unparsable_values(spark, folder, mirrors):
    expected = []
    for delivery_id, sheets in mirrors.items():
        headers, *records = sheets[None].values() if sheets else [{}]
        for record_no, record in enumerate(records, 1):
            for position, value in record.items():
                column = HEADER_TO_COLUMN.get(headers[position])
                try:
                    parse_cell(column, value)
                except ValueError:
                    value_type = "time" if column == "invoice_ts" else "number"
                    expected.append(
                        (
                            delivery_id,
                            record_no,
                            position + 1,
                            headers[position],
                            value,
                            value_type,
                        )
                    )
    assert expected
    assert_rows_equal(ingest.source_value_errors(spark, folder), expected)


def test_ingest_falls_back_rejects_invalid_files_and_caches_lines(spark, tmp_path):
    header = ",".join(HEADER)
    # Synthetic files, deliberately malformed.
    source_dir = add_files(
        tmp_path / "data",
        mirror_files=delivery_rows(
            [f"{header}\nm,1,1,,1", f'{header}\n"cut', f"{header}\nm,1,some,,1", None]
        ),
        workbook_archives=delivery_rows(
            [make_archive({"A": [HEADER, ["w", 1, 1, None, 1]]})] * 3
        ),
    )
    output_dir = tmp_path / "out"
    expected = [(1, "mirror", "m"), (2, "workbook", "w")]

    def run_ingest(data_dir):
        lines_df = ingest.ingest_with_fallback(spark, data_dir, str(output_dir))
        return lines_df.select("delivery_id", "source", "invoice")

    assert_rows_equal(run_ingest(source_dir), expected)
    assert Warehouse(spark, str(output_dir)).read(RAW_TRANSACTIONS).count() == 2
    assert json.loads((output_dir / "last_load.json").read_text()) == {"raw_rows": 2}
    assert_rows_equal(
        revisions.read_parquet(spark, str(output_dir / "rejected_deliveries")),
        [
            (3, "mirror", "bad_values", "1 row(s) with a bad time or number"),
            (4, "mirror", "unreadable", "the file is empty or malformed"),
        ],
    )

    assert_rows_equal(run_ingest(str(tmp_path / "sources-are-gone")), expected)

    for cache_file in list((output_dir / "line_cache" / "revision=1").iterdir()):
        cache_file.unlink()
    assert_rows_equal(run_ingest(source_dir), expected)
