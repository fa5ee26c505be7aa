"""End-to-end tests for weekly retraining, including restarts."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from shelfcast import cli
from shelfcast.plans import retrain as jobs
from shelfcast.plans.retrain import retrain
from shelfcast.storage.warehouse import RAW_TRANSACTIONS, Warehouse
from tests.builders import add_files, line, moment, seasonal_demand
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.fits


def make_sales_history(n_days=200, scale=1):
    """Build invoice lines for eight seasonal products, a cancellation and a postage charge."""
    sales = [
        line(
            stock_code=code,
            invoice_ts=datetime.fromordinal(sale_date.toordinal()),
            quantity=scale * units,
        )
        for code, sale_date, units in seasonal_demand(8, n_days)
    ]
    return [*sales, line(invoice="C999999", quantity=-5), line(stock_code="POST")]


def test_reusing_output_directory_requires_run_id(spark, tmp_path):
    data_dir = add_files(tmp_path / "data", invoice_lines=[line(price=None)])
    assert jobs.weekly_retrain(spark, data_dir, str(tmp_path)).first().raw_rows == 1
    add_files(tmp_path / "data", invoice_lines=[line()])
    with pytest.raises(ValueError, match="run_id"):
        jobs.weekly_retrain(spark, data_dir, str(tmp_path))
    assert (
        jobs.weekly_retrain(spark, data_dir, str(tmp_path), run_id=2).first().raw_rows
        == 2
    )


def test_cli_accepts_checks_time_format_and_extra_columns(spark, tmp_path, capsys):
    (tmp_path / "lines.csv").write_text(
        "Invoice,StockCode,Quantity,InvoiceDate,Price,Till\n1,10001,9,02.01.2024 12h,1,A"
    )
    rule = {
        "rule_id": 1,
        "relation_name": "fct_daily_sales",
        "rule_kind": "accepted_range",
    }
    rules = [rule | {"column_names": ["units_sold"], "max_value": 8}]
    (tmp_path / "checks.json").write_text(json.dumps(rules))
    paths = {
        "lines": "lines.csv",
        "checks": "checks.json",
        "warehouse": "w",
        "models": "m",
    }
    options = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
    options += ["--run-id=1", "--time-format=dd.MM.yyyy HH'h'", "--keep-extra-columns"]

    assert cli.main(["retrain", *options]) == 1
    result = json.loads(capsys.readouterr().out)
    assert (
        result["status"] == "blocked"
        and "fct_daily_sales(units_sold)" in result["reason"]
    )
    raw_df = Warehouse(spark, str(tmp_path / "w")).read(RAW_TRANSACTIONS)
    assert_rows_equal(raw_df.select("invoice_ts", "Till"), [(moment(1), "A")])
