import json

import pytest

from shelfcast.operators import marts, returns, sales_reports
from shelfcast.operators.quality import NotNull, QualityError, UniqueCombination
from shelfcast.operators.staging import dated_sales, dropped_lines, stage_sales
from shelfcast.plans import build
from shelfcast.plans.sales import mart_changes
from shelfcast.sources.headers import HeaderError
from shelfcast.storage.warehouse import (
    DIM_PRODUCT,
    FCT_DAILY_SALES,
    STG_TRANSACTIONS,
    Warehouse,
)
from tests.builders import add_files, batch_line, day, make_df, line, moment, table
from tests.compare import assert_rows_equal

NAN = float("nan")


def build_staged_sales(spark, lines):
    return stage_sales(make_df(spark, "invoice_lines", lines))


def test_cleaning_rules_apply_independently_and_account_for_all_lines(spark):
    valid = [
        line(invoice="c1"),
        line(invoice=""),
        line(stock_code="85123A"),
        line(invoice_ts=None),
    ]
    violations = {
        "quantity": [0, -1, None],
        "price": [0.0, -1.0, NAN, None],
        "invoice": ["C1", None],
        "stock_code": [
            "1234",
            "A12345",
            " 12345",
            "\n12345",
            "１２３４５",
            "POST",
            "",
            None,
        ],
    }
    invalid = [
        line(**{rule: value}) for rule, values in violations.items() for value in values
    ]
    lines_df = make_df(spark, "invoice_lines", [*valid, *invalid, {}])
    assert stage_sales(lines_df).count() == len(valid)
    assert_rows_equal(
        dropped_lines(lines_df).select("reasons"),
        [([rule],) for rule, values in violations.items() for _ in values]
        + [(list(violations),)],
    )


def test_duplicate_line_increases_units_but_not_order_count(spark):
    lines = [
        line(),
        line(),
        line(invoice="2", quantity=5),
        line(invoice="C3", quantity=-2),
    ]
    assert_rows_equal(
        marts.training_mart(build_staged_sales(spark, lines)),
        [("10001", day(0), 9, 13.5, 2)],
    )


def test_top_n_breaks_ties_by_ascending_stock_code(spark):
    lines = [line(stock_code=str(20_000 + n), quantity=9) for n in range(49)]
    lines += [
        line(stock_code="9999A"),
        line(stock_code="99999"),
        line(stock_code="100000"),
    ]
    codes = {
        row.stock_code
        for row in marts.training_mart(build_staged_sales(spark, lines)).collect()
    }
    assert len(codes) == 50 and "100000" in codes


def test_product_dimension_uses_most_frequent_description_including_null(spark):
    descriptions = {
        "10001": ["B", " B", "A"],
        "10002": ["b", "a", None],
        "10003": [None, None, "A"],
        "10004": [" ", "", "A"],
    }
    lines = [
        line(stock_code=code, description=text)
        for code in descriptions
        for text in descriptions[code]
    ]
    assert_rows_equal(
        marts.product_dimension(build_staged_sales(spark, lines)),
        zip(descriptions, ["B", "a", None, ""]),
    )


def test_credit_is_matched_to_latest_customer_sale_as_of_credit_time(spark):
    def make_credit(quantity, invoice_ts, **overrides):
        return line(
            invoice="C1", quantity=-quantity, invoice_ts=invoice_ts, **overrides
        )

    lines = [
        line(quantity=100, invoice_ts=moment(1)),
        line(quantity=200, invoice_ts=moment(5)),
        line(quantity=300, invoice_ts=moment(6), customer_id=NAN),
        make_credit(1, moment(0)),
        make_credit(2, moment(5, hour=11)),
        make_credit(4, moment(5)),
        make_credit(8, moment(400)),
        make_credit(16, moment(7), customer_id=NAN),
        make_credit(32, moment(7), customer_id=8.0),
        make_credit(-64, moment(7)),
    ]
    assert_rows_equal(
        returns.net_demand(make_df(spark, "invoice_lines", lines)).drop("stock_code"),
        [
            (day(0), 0, 0, 1, -1),
            (day(1), 100, 2, 0, 98),
            (day(5), 200, 12, 0, 188),
            (day(6), 300, 0, 0, 300),
            (day(7), 0, 0, 48, -48),
        ],
    )


def test_weekly_rankings_carry_forward_inactive_products_and_skip_empty_weeks(spark):
    sales = [("11111", 0, 9), ("22222", 0, 5), ("33333", 7, 6), ("22222", 28, 4)]
    lines = [
        line(stock_code=code, invoice_ts=moment(offset), quantity=n)
        for code, offset, n in sales
    ]
    assert_rows_equal(
        sales_reports.best_sellers_by_week(
            dated_sales(make_df(spark, "invoice_lines", lines)), 2
        ),
        [
            (day(7), "11111", 9, 1, None),
            (day(7), "22222", 5, 2, None),
            (day(14), "11111", 9, 1, 1),
            (day(14), "33333", 6, 2, None),
            (day(35), "11111", 9, 1, 1),
            (day(35), "22222", 9, 2, None),
        ],
    )


def test_point_in_time_marts_exclude_future_sales(spark):
    sales = [
        ("11111", 0, 3),
        ("11111", 1, 3),
        ("22222", 1, 5),
        ("22222", 5, 2),
        ("33333", 9, 8),
    ]
    lines = [
        line(stock_code=code, invoice_ts=moment(offset), quantity=n)
        for code, offset, n in sales
    ]
    snapshots = marts.marts_as_of(
        build_staged_sales(spark, lines), [day(2), day(5), day(9)], top_n=1
    )
    for mart, top_code in zip(snapshots, ["11111", "22222", "33333"], strict=True):
        assert_rows_equal(
            mart,
            [(code, day(offset), n) for code, offset, n in sales if code == top_code],
        )


def test_batches_can_replace_entire_series_in_mart(spark, tmp_path):
    history = [
        line(stock_code=code, quantity=n) for code, n in [("11111", 9), ("22222", 5)]
    ]
    data_dir = add_files(
        tmp_path,
        invoice_lines=[
            *history,
            line(stock_code="33333", invoice_ts=moment(3), quantity=4),
        ],
        line_batches=[
            batch_line(1, stock_code="33333"),
            batch_line(1, stock_code="11111"),
        ],
    )
    assert_rows_equal(
        mart_changes(spark, data_dir, top_n=2),
        [
            ("11111", day(0), "changed", 9.0, 1, 11.0, 1),
            ("22222", day(0), "removed", 5.0, 1, None, None),
            ("33333", day(0), "added", None, None, 2.0, 1),
            ("33333", day(3), "added", None, None, 4.0, 1),
        ],
    )


def test_replace_raw_table_is_idempotent_and_rejects_missing_columns(spark, tmp_path):
    data_dir = add_files(
        tmp_path / "data", invoice_lines=[line(price=NAN), line(), line()]
    )
    for _ in range(2):
        summary = build.replace_raw_table(spark, data_dir, str(tmp_path / "out"))
        assert_rows_equal(summary, [(3, 2, 3, moment(0), moment(0))])

    invalid_table = table("invoice_lines", [line()]).drop_columns(
        ["quantity", "invoice"]
    )
    with pytest.raises(HeaderError, match="invoice, quantity"):
        build.replace_raw_table(
            spark, add_files(tmp_path / "narrow", invoice_lines=invalid_table)
        )


def test_failed_check_skips_downstream_tables_and_preserves_existing_marts(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")
    build.build_marts(
        spark, add_files(tmp_path / "good", invoice_lines=[line()]), out_dir
    )
    assert spark.table("stg_transactions").count() == 1

    invalid_table = table("line_batches", [batch_line(1, quantity=0.5), batch_line(1)])
    assert_rows_equal(
        build.build_marts(
            spark, add_files(tmp_path / "bad", invoice_lines=invalid_table), out_dir
        ),
        [
            ("transactions", "passed", 2, 0),
            ("stg_transactions", "failed", 2, 1),
            ("dim_product", "skipped", None, None),
            ("fct_daily_sales", "skipped", None, None),
        ],
    )
    assert_rows_equal(
        Warehouse(spark, out_dir).read(FCT_DAILY_SALES), [("10001", day(0), 2, 3.0, 1)]
    )
    assert json.loads((tmp_path / "out" / "last_build.json").read_text()) == {
        "passed": False,
        "problems": ["accepted_range on stg_transactions(quantity): 1 failing"],
    }


def test_rebuild_combines_history_and_batches_for_rankings_and_descriptions(
    spark, tmp_path
):
    # Neither the history nor the batch alone would select product 22222 or description BOWL.
    history = [
        ("11111", None, 7),
        *[("22222", name, 1) for name in ["JUG"] * 3 + ["BOWL"] * 2],
    ]
    batch = [
        ("33333", None, 9.5),
        *[("22222", name, 1.5) for name in ["ARK"] * 3 + [" BOWL"] * 2],
    ]
    history, batch = (
        [dict(zip(("stock_code", "description", "quantity"), row)) for row in rows]
        for rows in (history, batch)
    )
    data_dir = add_files(
        tmp_path / "data",
        invoice_lines=[*[line(**row) for row in history], line(stock_code=None)],
        line_batches=[
            *[batch_line(1, **row) for row in batch],
            batch_line(2, price=NAN),
        ],
    )
    out_dir = str(tmp_path / "out")
    assert_rows_equal(
        build.rebuild_marts_gated(spark, data_dir, out_dir, top_n=1),
        [
            (1, "built", 7, 2, 1, 7.0),
            (2, "blocked", 14, 2, 1, 7.0),
            (3, "built", 13, 3, 1, 12.5),
        ],
    )
    products_df = Warehouse(spark, out_dir).read(DIM_PRODUCT)
    assert_rows_equal(
        products_df, [("11111", None), ("22222", "BOWL"), ("33333", None)]
    )


def test_invalid_history_also_blocks_subsequent_builds(spark, tmp_path):
    data_dir = add_files(
        tmp_path, invoice_lines=[line(invoice=None)], line_batches=[batch_line(1)] * 2
    )
    assert_rows_equal(
        build.rebuild_marts_gated(spark, data_dir),
        [
            (build_no, "blocked", n_rows, None, None, None)
            for build_no, n_rows in [(1, 1), (2, 3), (3, 3)]
        ],
    )


def test_fct_daily_sales_rejects_null_dates_in_strict_mode(spark, tmp_path):
    data_dir = add_files(tmp_path, invoice_lines=[line(invoice_ts=None)])
    assert build.fct_daily_sales(spark, data_dir).count() == 1
    with pytest.raises(QualityError, match="invoice_date"):
        build.fct_daily_sales(spark, data_dir, strict=True)


def test_staging_view_is_readable_across_sessions_and_after_drop(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    checks = {
        1: UniqueCombination("stg_transactions", ("invoice", "invoice_date")),
        2: NotNull("dim_product", "description"),
    }
    result_df = build.build_with_declared_checks(
        spark, data_dir, str(tmp_path), checks=checks
    )
    assert_rows_equal(
        result_df.select("rule_id", "status"), [(1, "failed"), (2, "skipped")]
    )

    view_name = warehouse.catalog_name(STG_TRANSACTIONS)
    staged_df = build.stg_transactions(spark, data_dir)
    assert warehouse.spark.table(view_name).dtypes == staged_df.dtypes
    spark.sql(f"DROP VIEW {view_name}")
    assert_rows_equal(warehouse.read_view(STG_TRANSACTIONS), staged_df.collect())
