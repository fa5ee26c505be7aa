import sys
import unicodedata
from datetime import date, datetime

from pyspark.sql import functions as F

from shelfcast.functions import dates, metrics, values

NAN, INFINITY = float("nan"), float("inf")


def assert_maps(spark, column_fn, dtype, cases):
    """Assert that ``column_fn`` maps each key of ``cases`` to its expected value."""
    df = spark.createDataFrame(
        [(value,) for value in cases], f"given {dtype}"
    ).coalesce(1)
    actual = [row[0] for row in df.select(column_fn(F.col("given"))).collect()]
    assert dict(zip(cases, actual)) == cases


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    expected = [
        character for character in characters if unicodedata.category(character) == "Zs"
    ]
    assert list(values.SPACE_SEPARATORS) == expected


def test_strip_spaces_preserves_tabs_and_inner_spaces(spark):
    cases = {"　 A  B ": "A  B", " \tA\n ": "\tA\n", "  ": "", None: None}
    assert_maps(spark, values.strip_spaces, "string", cases)


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid = ["1e3", "+1", "1.", ".5", " 1", "1\n", "NaN", "3,50", "１２", "", None]
    cases = {"12": 12.0, "-0.5": -0.5, "007.250": 7.25, **dict.fromkeys(invalid)}
    assert_maps(spark, values.parse_decimal, "string", cases)


def test_nan_is_neither_positive_nor_finite(spark):
    assert_maps(
        spark, values.is_positive, "double", {0.1: True, 0.0: False, NAN: False}
    )
    not_finite = dict.fromkeys([NAN, INFINITY, -INFINITY, None], False)
    assert_maps(spark, values.is_finite, "double", {-3.0: True, **not_finite})


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "2024-01-01",
        "0000-01-01 00:00:00",
        "31/12/2024 9:05",
        "1/2/2024 9:5",
    ]
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        # This timestamp falls in the DST gap of the session time zone.
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, dates.parse_time, "string", cases)


def test_serial_dates_convert_to_timestamps_rounded_to_nearest_second(spark):
    cases = {
        45316.7333333333: datetime(2024, 1, 25, 17, 36),
        45316.9999999: datetime(2024, 1, 26),
        0.0: datetime(1899, 12, 30),
        1e30: None,
        3e6: None,
        NAN: None,
    }
    assert_maps(spark, dates.serial_time, "double", cases)


def test_date_truncation_ignores_session_time_zone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 45)
    assert_maps(
        spark, dates.hour_start, "timestamp_ntz", {dst_gap_ts: datetime(2024, 3, 10, 2)}
    )
    assert_maps(
        spark,
        dates.month_start,
        "timestamp_ntz",
        {datetime(2024, 3, 1): date(2024, 3, 1)},
    )
    week_cases = {
        date(2024, 3, 10): date(2024, 3, 4),
        date(2024, 3, 11): date(2024, 3, 11),
    }
    assert_maps(spark, dates.week_start, "date", week_cases)


def test_gain_pct_is_zero_when_baseline_error_is_zero(spark):
    cases = {0.0: 0.0, 4.0: 50.0, 1.0: -100.0, None: None}
    assert_maps(
        spark, lambda baseline: metrics.gain_pct(F.lit(2.0), baseline), "double", cases
    )
