"""Tests for parsing JSON training reports. The malformed reports are synthetic."""

import json
import random

from shelfcast.plans.promotion import report_history
from shelfcast.sources.reports import parse_champions, parse_runs
from tests.builders import add_files, make_df
from tests.compare import assert_rows_equal

REQUIRED_JSON_FIELDS = '"mae": 1.5, "trained_at": 10'


def parse_reports(spark, reports):
    rows = [(run_id, "model", report) for run_id, report in enumerate(reports)]
    return parse_runs(make_df(spark, "challenger_reports", rows))


def test_usable_report_requires_valid_json_object_with_numeric_mae_and_trained_at(
    spark,
):
    usable = [
        f"{{{REQUIRED_JSON_FIELDS}}}",
        f' \n{{ "old": {{"mae": "x"}}, "note": "NaN \\" ]", {REQUIRED_JSON_FIELDS} }}\r\n',
        f'{{"rmse": [1, {{"mae": 3}}], "n_test": {{"mae": 4}}, {REQUIRED_JSON_FIELDS}}}',
        f'{{"mae": 9, {REQUIRED_JSON_FIELDS}}}',
        '{"trained_at": 1e1, "mae": 15E-1}',
    ]
    unusable = [
        None,
        "",
        "null",
        "{}",
        f"{{{REQUIRED_JSON_FIELDS}",
        f'{{{REQUIRED_JSON_FIELDS}, "rmse": 2',
        f'{{"rmse": "high", {REQUIRED_JSON_FIELDS}, "n_test',
        f"{{{REQUIRED_JSON_FIELDS},}}",
        f"[{{{REQUIRED_JSON_FIELDS}}}]",
        f"{{{REQUIRED_JSON_FIELDS}}} trailing",
        f"{{{REQUIRED_JSON_FIELDS}}}]",
        f'{{{REQUIRED_JSON_FIELDS}}},"end"',
        f'{{{REQUIRED_JSON_FIELDS}}},"end"]',
        f"{{{REQUIRED_JSON_FIELDS}}},{{{REQUIRED_JSON_FIELDS}}}",
        f'{{{REQUIRED_JSON_FIELDS}, "rmse": NaN}}',
        f'{{{REQUIRED_JSON_FIELDS}, "other": [-Infinity]}}',
        "{'mae': 1.5, 'trained_at': 10}",
        '{"MAE": 1.5, "trained_at": 10}',
        '{"mae": "1.5", "trained_at": 10}',
        '{"mae": "NaN", "trained_at": 10}',
        '{"mae": true, "trained_at": 10}',
        '{"mae": 1e999, "trained_at": 10}',
        '{"mae": 1.5, "trained_at": null}',
        f'{{"earlier": {{{REQUIRED_JSON_FIELDS}}}}}',
    ]
    expected = [(report, True, 1.5, 10.0) for report in usable]
    expected += [(report, False, None, None) for report in unusable]
    parsed_df = parse_reports(spark, usable + unusable)
    assert_rows_equal(
        parsed_df.select("report", "usable", "mae", "trained_at"), expected
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    report = (
        '{"rmse": "2", "baseline_mae": 3, "mae_improvement_pct": "", '
        f'"n_train": 1.5, "n_test": "4", "n_series": 5, {REQUIRED_JSON_FIELDS}}}'
    )
    fields = [
        "rmse",
        "baseline_mae",
        "mae_improvement_pct",
        "n_train",
        "n_test",
        "n_series",
    ]
    assert_rows_equal(
        parse_reports(spark, [report]).select(*fields),
        [(None, 3.0, None, None, None, 5)],
    )


def test_champion_record_requires_only_mae(spark):
    records = make_df(
        spark, "champion_records", [("a", '{"mae": 0}'), ("b", '{"rmse": 1}')]
    )
    assert_rows_equal(
        parse_champions(records).select("model_key", "mae"), [("a", 0.0), ("b", None)]
    )


def test_report_history_json_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)
    maes = [
        5e-324,
        1.7976931348623157e308,
        *(rng.lognormvariate(0, 20) for _ in range(200)),
    ]
    reports = [
        json.dumps({"mae": mae, "trained_at": 0.1, "n_train": 2**62 + 1})
        for mae in maes
    ]
    rows = [(run_id, " é\n", report, "") for run_id, report in enumerate(reports)]
    history = report_history(
        spark, add_files(tmp_path, challenger_reports=rows + rows[:9])
    )
    stored = history.orderBy("run_id").select(
        "model_key", "mae", "n_train", "model_path"
    )
    assert list(map(tuple, stored.collect())) == [
        (" é\n", mae, 2**62 + 1, "") for mae in maes
    ]
