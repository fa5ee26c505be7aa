"""Tests for workbook ingestion edge cases. The corrupt archives are synthetic."""

from datetime import datetime

import pytest

from shelfcast.plans.ingest import ingest_workbooks
from shelfcast.sources.sheets import load_deliveries
from shelfcast.sources.workbooks import workbook_rows
from shelfcast.storage import revisions
from tests.builders import (
    RawCell,
    make_archive,
    delivery_rows,
    make_df,
    make_workbook,
    make_zip,
)
from tests.compare import assert_rows_equal

HEADER = ["Invoice", "StockCode", "Quantity", "InvoiceDate", "Price"]
ROW = [500001, 10001, 2, 45293.5, 1.5]
NOON = datetime(2024, 1, 2, 12)


def load(spark, archives):
    return load_deliveries(
        workbook_rows(make_df(spark, "workbook_archives", delivery_rows(archives)))
    )


def test_unions_sheets_by_column_name_and_keeps_duplicates(spark):
    sheets = {
        "First": [HEADER, ROW, [], ["", None], ROW],
        "Empty": [],
        "Turned": [HEADER[::-1], ROW[::-1]],
        "Partial": [["Country", *[None] * 26, "Invoice"], [" X ", *[None] * 26, "C9"]],
    }
    sale = ("500001", "10001", None, 2.0, NOON, 1.5, None, None)
    assert_rows_equal(
        load(spark, [make_archive(sheets)]).lines,
        [
            (1, "First", 2, *sale),
            (1, "First", 5, *sale),
            (1, "Turned", 2, *sale),
            (1, "Partial", 2, "C9", *[None] * 6, " X "),
        ],
    )


def test_parses_numeric_text_formula_and_rich_text_cells(spark):
    rich_text = "<si><r><t>BIG </t></r><r><t>JUG</t></r><rPh><t>guide</t></rPh></si>"
    row = [
        RawCell("><v>5.00001E5</v>"),
        10001.0,
        "0.5",
        "1/2/2024 12:00",
        RawCell("><f>1/1000</f><v>1E-3</v>"),
        RawCell('t="s"><v>0</v>'),
        RawCell('t="str"><f>A1</f><v>Ostrelia</v>'),
    ]
    archive = make_archive(
        {"A": [[*HEADER, "Description", "Country"], row]}, [rich_text]
    )
    assert_rows_equal(
        load(spark, [archive]).lines,
        [(1, "A", 2, "500001", "10001", "BIG JUG", 0.5, NOON, 0.001, None, "Ostrelia")],
    )


def test_archive_is_loaded_or_rejected_atomically(spark):
    valid_sheets = {"A": [HEADER, ROW]}
    cases = [
        (
            make_zip(
                {"a.txt": "", "z.xlsx": make_workbook(valid_sheets), "b.xlsx": b"junk"}
            ),
            "loaded",
        ),
        (
            make_zip({"z.xlsx": b"junk", "b.xlsx": make_workbook(valid_sheets)}),
            "unreadable",
        ),
        (None, "unreadable"),
        (make_archive(valid_sheets)[:-30], "unreadable"),
        (make_zip({"about.txt": "no workbook"}), "unreadable"),
        (
            make_archive({**valid_sheets, "B": [HEADER, [RawCell("><v>1")]]}),
            "unreadable",
        ),
        (
            make_archive({**valid_sheets, "B": [HEADER, [RawCell('t="s"><v>9</v>')]]}),
            "unreadable",
        ),
        (make_archive({"A": []}), "bad_headers"),
        (make_archive({"A": [[], HEADER, ROW]}), "bad_headers"),
        (make_archive({"A": [HEADER[:-1], ROW[:-1]]}), "bad_headers"),
        (make_archive({"A": [[*HEADER, "Price"], ROW]}), "bad_headers"),
        (make_archive({**valid_sheets, "B": [["invoice"], ["1"]]}), "bad_headers"),
        (
            make_archive({**valid_sheets, "B": [HEADER, [1, 1, 1, "45293.5", 1]]}),
            "bad_values",
        ),
        (
            make_archive(
                {**valid_sheets, "B": [HEADER, [1, 1, RawCell('t="b"><v>1</v>')]]}
            ),
            "bad_values",
        ),
    ]
    result = load(spark, [archive for archive, _ in cases])
    statuses = [status for _, status in cases]
    assert_rows_equal(
        result.ledger.select("delivery_id", "status"), enumerate(statuses, 1)
    )
    assert_rows_equal(result.lines.select("delivery_id"), [(1,)])


def test_ingests_directory_of_zip_files(spark, tmp_path):
    input_dir = tmp_path / "the zips"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "outlet_007.zip").write_bytes(
        make_archive({"A": [HEADER, *[ROW] * 12_000]})
    )
    (input_dir / "outlet_008.zip").write_bytes(make_archive({"A": [HEADER[2:]]}))
    (input_dir / "outlet 010.zip").touch()
    (input_dir / "notes_009.txt").write_text("not an archive")

    lines_df = ingest_workbooks(
        spark, str(input_dir), str(output_dir), loose_files=True
    )
    assert_rows_equal(lines_df.groupBy("delivery_id").count(), [(7, 12_000)])
    assert_rows_equal(
        revisions.read_parquet(spark, str(output_dir / "rejected_archives")),
        [
            (8, "bad_headers", "no header for invoice, stock_code"),
            (10, "unreadable", "the file is empty or malformed"),
        ],
    )

    (input_dir / "resent_7.zip").write_bytes(make_archive({"A": [HEADER, ROW]}))
    with pytest.raises(ValueError, match="numbered 7"):
        ingest_workbooks(spark, str(input_dir), loose_files=True)
