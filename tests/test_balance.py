"""Test that file size does not affect the loaded lines. All input files are synthetic."""

import io
import re
import zipfile

import pytest

from shelfcast.sources import balance
from shelfcast.sources.deliveries import read_files
from shelfcast.sources.mirrors import mirror_rows
from shelfcast.sources.sheets import load_deliveries
from shelfcast.sources.workbooks import workbook_rows
from shelfcast.storage import scratch
from tests.builders import delivery_rows, make_df, make_workbook, make_zip
from tests.compare import assert_rows_equal

HEADER = ["Invoice", "StockCode", "Quantity", "InvoiceDate", "Price"]
N_ROWS = 12_000


def as_csv(rows):
    return "\n".join(map(",".join, rows))


def as_archive(rows):
    """Build a zipped workbook where only every tenth row has a row number, which XLSX allows."""
    workbook = zipfile.ZipFile(io.BytesIO(make_workbook({"A": rows})))
    row_no_pattern = re.compile(rb'<row r="\d*[1-9]"')
    parts = {
        name: row_no_pattern.sub(b"<row", workbook.read(name))
        for name in workbook.namelist()
    }
    return make_zip({"ledger.xlsx": make_zip(parts)})


@pytest.mark.parametrize("last_price, n_loaded", [("1", N_ROWS), ("free", 0)])
@pytest.mark.parametrize(
    "table, pack, unpack",
    [
        ("mirror_files", as_csv, mirror_rows),
        ("workbook_archives", as_archive, workbook_rows),
    ],
)
def test_loads_each_line_of_large_file_once_with_row_number(
    spark, monkeypatch, table, pack, unpack, last_price, n_loaded
):
    monkeypatch.setattr(scratch, "ROWS_PER_FILE", N_ROWS // 4)
    rows = [HEADER, *([str(n), "10001", "2", "", "1"] for n in range(2, N_ROWS + 2))]
    rows[-1][-1] = last_price
    files_df = make_df(spark, table, delivery_rows([pack(rows), pack(rows[:3]), None]))
    lines_df = load_deliveries(unpack(balance.repartition_documents(files_df))).lines
    expected = [(1, n, str(n)) for n in range(2, n_loaded + 2)] + [
        (2, 2, "2"),
        (2, 3, "3"),
    ]
    assert_rows_equal(lines_df.select("delivery_id", "row_no", "invoice"), expected)
    assert len(lines_df.inputFiles()) > 4


def test_skips_shuffle_when_input_has_enough_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    files_df = spark.range(0, 100, 1, parallelism).selectExpr(
        "id AS delivery_id", "'a,b' AS content"
    )
    assert balance.repartition_documents(files_df) is files_df


def test_reads_one_row_per_file_regardless_of_name_and_size(spark, tmp_path):
    contents = {"a+b %20é.zip": b"x", "empty +%.zip": None, "plain.zip": b"y"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content or b"")
    expected = [
        (f"file:{tmp_path}/{name}", content) for name, content in contents.items()
    ]
    assert_rows_equal(read_files(spark, str(tmp_path)), expected)
