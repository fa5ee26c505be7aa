"""Test jobs on small inputs against hand-calculated results."""

import json
from math import sqrt

import pytest

from shelfcast.jobs import JOBS
from shelfcast.storage import revisions
from tests.builders import add_files, batch_line, day, moment, series
from tests.compare import assert_rows_equal

# Day 0 is Monday, January 1. Day 31 is February 1 and day 60 is March 1.
INPUT_TABLES = {
    "invoice_lines": [
        ("1", "11111", "JUG", 2, moment(0), 1.5, None, "A"),
        ("1", "11111", "JUG", 2, moment(0), 1.5, float("nan"), "A"),
        ("2", "11111", " MUG", 6, moment(8), 1.0, 7.0, "A"),
        ("3", "22222", None, 5, moment(8), 2.0, 7.0, None),
        ("4", "22222", None, 1, moment(31), 2.0, 7.0, "A"),
        ("C5", "11111", "JUG", -1, moment(0), 1.5, 7.0, "A"),
        ("6", "POST", "POSTAGE", 1, moment(0), 3.0, 7.0, "A"),
        ("7", "11111", "JUG", 4, moment(31), 0.0, 7.0, "A"),
    ],
    # All batches were received on day 100.
    "line_batches": [
        batch_line(
            1, invoice="8", stock_code="33333", quantity=3, invoice_ts=moment(98)
        ),
        batch_line(
            2, invoice="9", stock_code="11111", quantity=0.5, invoice_ts=moment(100)
        ),
        batch_line(2, invoice=None, price=float("nan")),
    ],
    # Day 28 is the only train row, and days 60 and 61 are the test rows.
    "daily_demand": series("A", [10] * 28 + [17]) + series("A", [3, 10], start=60),
    "forecast_log": [
        (1, "A", day(60), 2.0, 7.0),
        (1, "A", day(61), 17.0, None),
        (1, "A", day(61), 17.0, None),
        (2, "A", day(0), -1.0, None),
        (2, "A", day(40), 5.0, None),
    ],
    "challenger_reports": [
        (run_id, "m", json.dumps({"mae": mae, "trained_at": run_id}))
        for run_id, mae in enumerate([99.5, 98.5, 96, 96, 97], 1)
    ],
    "champion_records": [("m", '{"mae": 100}')],
}

EXPECTED = {
    "product_ranking": [
        ("11111", 10, 12.0, 1, 0.625, True),
        ("22222", 6, 12.0, 2, 1.0, True),
    ],
    "description_variants": [
        ("11111", "JUG", 2, day(0), day(0), 1),
        ("11111", "MUG", 1, day(8), day(8), 2),
        ("22222", None, 2, day(8), day(31), 1),
    ],
    "weekly_product_report": [
        ("11111", day(0), "JUG", 4, 6.0, 1, 0, 1.0),
        ("11111", day(7), "JUG", 6, 6.0, 1, 4, 0.375),
        ("22222", day(7), None, 5, 10.0, 1, 0, 0.625),
        ("22222", day(28), None, 1, 2.0, 1, 0, 1.0),
    ],
    "country_daily_sales": [
        ("A", "11111", day(0), 4, 6.0, 1, 1),
        ("A", "11111", day(8), 6, 6.0, 1, 1),
        ("A", "22222", day(31), 1, 2.0, 1, 2),
        (None, "22222", day(8), 5, 10.0, 1, 1),
    ],
    "mart_reconciliation": [
        (day(0), "in_mart", 4, 15),
        (day(0), "cancelled", 1, -1),
        (day(0), "not_product", 1, 1),
        (day(31), "in_mart", 1, 1),
        (day(31), "bad_price", 1, 4),
    ],
    "repeated_lines_audit": [("11111", day(0), 2, 4, 1, 2)],
    "arrival_delays": [(0, 1, 0.5, 1 / 7), (2, 1, 3.0, 1.0)],
    "rebuild_marts_gated": [
        (1, "built", 8, 2, 4, 16.0),
        (2, "blocked", 11, 2, 4, 16.0),
        (3, "built", 9, 3, 5, 19.0),
    ],
    "check_not_null": [
        ("invoice", 2, None, "10001", 2.0, moment(0), None),
        ("price", 2, None, "10001", 2.0, moment(0), None),
    ],
    "check_accepted_range": [
        ("quantity", -1.0, None, "C5", "11111", moment(0), False),
        ("price", 0.0, None, "7", "11111", moment(31), False),
        ("quantity", 0.5, 2, "9", "11111", moment(100), True),
    ],
    "build_with_declared_checks": [
        (1, "transactions", "passed", 0, False),
        (2, "stg_transactions", "passed", 0, False),
        (3, "stg_transactions", "passed", 0, False),
        (4, "dim_product", "failed", 1, False),
        (5, "dim_product", "passed", 0, False),
        (6, "fct_daily_sales", "passed", 0, False),
        (7, "fct_daily_sales", "passed", 0, False),
    ],
    "series_gap_profile": [("A", 31, day(0), day(61), 31, 31, 29, 0, 3, 1)],
    "feature_drift": [
        ("units_sold", 17.0, 6.5, 1.0),
        ("lag_1", 10.0, 10.0, 0.5),
        ("lag_7", 10.0, 10.0, 0.0),
        ("lag_28", 10.0, 10.0, 0.0),
        ("rolling_mean_7", 10.0, 10.5, 0.5),
        ("rolling_mean_28", 10.0, 10.125, 0.5),
    ],
    "baseline_backtest": [
        (0, "lag_1", 2, 10.5, sqrt(122.5), -200.0),
        (0, "lag_7", 2, 3.5, sqrt(24.5), 0.0),
        (0, "lag_28", 2, 3.5, sqrt(24.5), 0.0),
        (0, "rolling_mean_7", 2, 4.0, sqrt(32), -100 / 7),
        (0, "rolling_mean_28", 2, 3.625, sqrt(26.28125), -25 / 7),
        (1, "lag_1", 1, 7.0, 7.0, 0.0),
        (1, "lag_7", 1, 7.0, 7.0, 0.0),
        (1, "lag_28", 1, 7.0, 7.0, 0.0),
        (1, "rolling_mean_7", 1, 7.0, 7.0, 0.0),
        (1, "rolling_mean_28", 1, 7.0, 7.0, 0.0),
    ],
    "smoothing_baseline": [
        ("A", 10, 2, 7.0, 3.885, 9.937),
        ("A", 30, 2, 7.0, 4.865, 9.559),
        ("A", 50, 2, 7.0, 6.125, 9.125),
    ],
    "forecast_metrics": [(1, 2, 1, 4.0, 5.0, 3.5, -100 / 7)],
    "forecast_error_breakdown": [
        ("all", "all", 3, 23, 19.0, 6.0, sqrt(50), 18 / 23),
        ("stock_code", "A", 3, 23, 19.0, 6.0, sqrt(50), 18 / 23),
        ("day_of_week", "0", 1, 10, 0.0, 10.0, 10.0, 1.0),
        ("day_of_week", "4", 1, 3, 2.0, 1.0, 1.0, 1 / 3),
        ("day_of_week", "5", 1, 10, 17.0, 7.0, 7.0, 0.7),
        ("month", "1", 1, 10, 0.0, 10.0, 10.0, 1.0),
        ("month", "3", 2, 13, 19.0, 4.0, 5.0, 8 / 13),
    ],
    "same_holdout_gate": [(1, 1, 1.0, 4.0, 75.0, True), (2, 1, 10.0, None, None, True)],
    "promotion_threshold_sweep": [
        ("m", 0, 4, 4, 96.0, 96.0),
        ("m", 1, 2, 3, 96.0, 96.0),
        ("m", 2, 1, 3, 96.0, 96.0),
        ("m", 5, 0, None, 100.0, 96.0),
        ("m", 10, 0, None, 100.0, 96.0),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("by_hand"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, data, name):
    assert_rows_equal(JOBS[name](spark, data), EXPECTED[name])


def test_promotion_replay_stores_versioned_champion_history(spark, data, tmp_path):
    JOBS["promotion_replay"](spark, data, str(tmp_path))
    history_df = revisions.read_parquet(spark, str(tmp_path / "champion_history"))
    assert_rows_equal(history_df, [("m", 1, 2, 98.5), ("m", 2, 3, 96.0)])


def test_calendar_features_fill_missing_days_with_zero(spark, tmp_path):
    demand = [("B", day(0), 28), ("B", day(22), 7), ("B", day(29), 5)]
    data_dir = add_files(tmp_path, daily_demand=demand)
    assert_rows_equal(
        JOBS["calendar_feature_frame"](spark, data_dir),
        [
            ("B", day(28), 0, True, 0, 0, 28, 1.0, 1.25, 0, 1),
            ("B", day(29), 5, False, 0, 7, 0, 1.0, 0.25, 1, 1),
        ],
    )


def test_seasonal_index_is_relative_to_series_mean(spark, tmp_path):
    data_dir = add_files(
        tmp_path, daily_demand=[("B", day(0), 2), ("B", day(7), 4), ("B", day(31), 9)]
    )
    assert_rows_equal(
        JOBS["seasonal_profile"](spark, data_dir),
        [
            ("B", "day_of_week", 0, 2, 3.0, 0.6),
            ("B", "day_of_week", 3, 1, 9.0, 1.8),
            ("B", "month", 1, 2, 3.0, 0.6),
            ("B", "month", 2, 1, 9.0, 1.8),
        ],
    )
