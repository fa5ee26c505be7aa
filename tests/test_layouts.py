"""Test ingestion with per-file timestamp formats and extra columns. Invalid files are synthetic."""

from datetime import datetime

from shelfcast.plans.ingest import ingest_extra_columns
from shelfcast.storage import revisions
from shelfcast.storage.warehouse import RAW_TRANSACTIONS, Warehouse
from tests.builders import add_files, delivery_rows
from tests.compare import assert_rows_equal

HEADER = "Invoice,StockCode,Quantity,Price,InvoiceDate"
ISO = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST = "M/d/yyyy H:mm"
DAY_FIRST = "d/M/yyyy H:mm"


def test_time_format_and_extra_columns_are_detected_per_file(spark, tmp_path):
    files = [
        f"{HEADER},Till No.,price.,PRICE,Region\n1,A,2,0.5,3/10/2024 2:30, 4,,x=y,north",
        f"{HEADER},REGION\n1,A,2,0.5,3/10/2024 2:30,south\n1,A,2,0.5,13/10/2024 2:30,",
        f"{HEADER}\n1,A,2,0.5,",
        f"{HEADER}\n1,A,2,0.5,1/13/2024 0:00\n1,A,2,0.5,13/1/2024 0:00",
        f"{HEADER}\n1,A,2,0.5,2023-02-29 00:00:00",
        f"{HEADER},Note,Note\n1,A,2,0.5,,a,b",
        f"{HEADER}\n1,A,2e1,0.5,",
        "Invoice\n1",
        f"{HEADER}\n1",
        None,
    ]
    data_dir = add_files(tmp_path, mirror_files=delivery_rows(files))
    lines_df = ingest_extra_columns(spark, data_dir, data_dir)
    first_file_extras = ["PRICE=x=y", "Region=north", "Till No.= 4"]
    assert_rows_equal(
        lines_df.select(
            "delivery_id", "record_no", "invoice_ts", "time_format", "extras"
        ),
        [
            (1, 1, datetime(2024, 3, 10, 2, 30), MONTH_FIRST, first_file_extras),
            (2, 1, datetime(2024, 10, 3, 2, 30), DAY_FIRST, ["REGION=south"]),
            (2, 2, datetime(2024, 10, 13, 2, 30), DAY_FIRST, []),
            (3, 1, None, ISO, []),
        ],
    )
    common_df = lines_df.drop(
        "delivery_id", "record_no", "invoice_ts", "time_format", "extras"
    )
    assert_rows_equal(common_df, [("1", "A", None, 2, 0.5, None, None)] * 4)
    raw_df = Warehouse(spark, data_dir).read(RAW_TRANSACTIONS)
    assert_rows_equal(raw_df.select("`Till No.`"), [(" 4",), (None,), (None,), (None,)])
    assert_rows_equal(
        revisions.read_parquet(spark, f"{data_dir}/rejected_files").drop("status"),
        [
            (4, "no time format fits all rows"),
            (5, "no time format fits all rows"),
            (6, "several headers for Note"),
            (7, "1 row(s) with a bad number"),
            (8, "no header for invoice_ts, price, quantity, stock_code"),
            (9, "the file is empty or malformed"),
            (10, "the file is empty or malformed"),
        ],
    )


def test_time_formats_are_configurable(spark, tmp_path):
    files = [
        f"{HEADER}\n1,A,2,0.5,{time}" for time in ("5. Jan 2024 at 07", "1/5/2024 7:00")
    ]
    data_dir = add_files(tmp_path, mirror_files=delivery_rows(files))
    lines_df = ingest_extra_columns(
        spark, data_dir, time_formats=["d. MMM yyyy 'at' HH"]
    )
    assert_rows_equal(
        lines_df.select("invoice_ts", "extras"), [(datetime(2024, 1, 5, 7), [])]
    )
