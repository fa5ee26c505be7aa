from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from shelfcast.schemas import LINE_COLUMNS
from shelfcast.sources.cache import read_cached_lines
from shelfcast.sources.headers import HeaderError, normalise
from tests.compare import assert_rows_equal

REQUIRED = (
    "Invoice string, StockCode string, Quantity int, InvoiceDate string, Price double"
)
ROW = ("1", "10001", 3, "2024-01-02 08:30:00", 2.5)
TIME = datetime(2024, 1, 2, 8, 30)


@pytest.mark.parametrize(
    "header", ["Customer ID", "CustomerID", "Customer_ID", "customer_id"]
)
def test_headers_map_to_line_schema_with_extra_columns_last(spark, header):
    schema = f"`Till.No` string, {REQUIRED}, `{header}` int"
    lines_df = normalise(spark.createDataFrame([("x", *ROW, 9)], schema))
    assert lines_df.columns == [*LINE_COLUMNS, "Till.No"]
    assert dict(lines_df.dtypes)["quantity"] == "bigint"
    assert_rows_equal(lines_df, [("1", "10001", None, 3, TIME, 2.5, 9.0, None, "x")])


def test_missing_columns_are_reported_in_sorted_order(spark):
    source_df = spark.createDataFrame([("1", 2.0)], "Invoice string, PRICE double")
    with pytest.raises(HeaderError, match="invoice_ts, price, quantity, stock_code$"):
        normalise(source_df)


def test_multiple_headers_for_same_column_are_rejected(spark):
    source_df = spark.createDataFrame(
        [(*ROW, 1, 2)], f"{REQUIRED}, CustomerID int, Customer_ID int"
    )
    with pytest.raises(HeaderError, match="customer_id"):
        normalise(source_df)


def test_decimals_are_preserved_in_measures_and_dropped_from_ids(spark):
    source_df = spark.createDataFrame(
        [(53636512.0, 10001, 0.5, "1/2/2024 8:30", float("nan"))],
        "Invoice double, StockCode int, Quantity double, InvoiceDate string, Price double",
    )
    assert_rows_equal(
        normalise(source_df), [("53636512", "10001", None, 0.5, TIME, None, None, None)]
    )


def test_nonstandard_timestamp_requires_explicit_format(spark):
    source_df = spark.createDataFrame(
        [("1", "10001", 3, "02.01.2024 08:30", 2.5)], REQUIRED
    )
    assert normalise(source_df, "dd.MM.yyyy HH:mm").first().invoice_ts == TIME
    with pytest.raises(PySparkException, match="cannot read invoice_ts"):
        normalise(source_df).collect()


def test_cache_is_populated_once_from_first_readable_source(spark, tmp_path):
    # A synthetic, deliberately corrupt file. The error only surfaces when its rows are read.
    (tmp_path / "broken.parquet").write_bytes(b"PAR1 cut off")
    (tmp_path / "lines.csv").write_text(
        "Invoice,StockCode,Quantity,InvoiceDate,Price\n1,2,3,,4\n"
    )
    sources = [
        lambda: spark.read.parquet(str(tmp_path / "absent")),
        lambda: spark.read.schema(REQUIRED).parquet(str(tmp_path / "broken.parquet")),
        lambda: spark.read.csv(str(tmp_path / "lines.csv"), header=True),
    ]
    expected = [("1", "2", None, 3.0, None, 4.0, None, None)]
    assert_rows_equal(
        read_cached_lines(spark, str(tmp_path / "cache"), sources), expected
    )
    assert_rows_equal(
        read_cached_lines(spark, str(tmp_path / "cache"), sources[:1]), expected
    )
