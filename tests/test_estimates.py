"""Test that each approximate aggregate is within its error bound of the exact result."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shelfcast.operators.sketches import approx_best_sellers
from shelfcast.plans import estimates
from tests.compare import sql_rows


@pytest.fixture(params=["usual", "odd"])
def folder(request, data_root, odd_data):
    return str(odd_data if request.param == "odd" else data_root / "sf0.1")


def assert_counts_are_close(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(
        error <= (max(0.15 * exact, 2) if exact else 0) for error, exact in errors
    )
    assert sum(error <= max(0.05 * exact, 1) for error, exact in errors) >= 0.95 * len(
        errors
    )


def assert_is_quantile(value, sorted_values, share, tolerance):
    assert (
        bisect_left(sorted_values, value)
        <= (share + tolerance) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (share - tolerance) * len(sorted_values) - 1
    )
    assert bisect_left(sorted_values, value) < bisect_right(sorted_values, value)


def test_order_counts(spark, folder):
    expected = sql_rows(
        """
        SELECT ['product_month', 'product', 'month', 'all'][grouping(stock_code, month) + 1],
            stock_code, month, count(*), count(DISTINCT invoice), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM sales)
        WHERE month IS NOT NULL
        GROUP BY CUBE (stock_code, month)
        """,
        folder,
    )
    actual = {
        row[:4]: row for row in estimates.approx_order_counts(spark, folder).collect()
    }
    assert actual.keys() == {row[:4] for row in expected}
    for column in (4, 5):
        assert_counts_are_close(
            (actual[row[:4]][column], row[column]) for row in expected
        )


def test_raw_profile(spark, folder):
    expected = sql_rows(
        """
        SELECT month, name, count(*), count(*) - count(value), count(DISTINCT value)
        FROM (
            SELECT date_trunc('month', invoice_ts)::DATE AS month,
                COLUMNS(* EXCLUDE (batch_id, received_at, is_sale))::VARCHAR
            FROM history
        ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE month)))
        GROUP BY ALL
        """,
        folder,
    )
    actual = {
        row[:4]: row[4] for row in estimates.approx_raw_profile(spark, folder).collect()
    }
    assert actual.keys() == {row[:4] for row in expected}
    assert_counts_are_close((actual[row[:4]], row[4]) for row in expected)


def test_feature_quantiles(spark, folder):
    values_by_feature = dict(
        sql_rows(
            """
            SELECT feature, list(value::DOUBLE ORDER BY value)
            FROM frame UNPIVOT (value FOR feature IN (COLUMNS('units_sold|lag_.*|rolling_.*')))
            WHERE split = 'train'
            GROUP BY ALL
            """,
            folder,
        )
    )
    rows = estimates.approx_feature_quantiles(spark, folder).orderBy("pct").collect()
    for feature, values in values_by_feature.items():
        feature_rows = [row for row in rows if row.feature == feature]
        assert [row[1:3] for row in feature_rows] == [
            (pct, len(values)) for pct in range(1, 100)
        ]
        assert feature_rows == sorted(feature_rows, key=lambda row: row.approx_value)
        for row in feature_rows:
            assert_is_quantile(row.approx_value, values, row.pct / 100, 0.001)


def test_error_quantiles(spark, folder):
    query = (
        "SELECT stock_code, list(abs(units_sold - prediction)) FROM scored GROUP BY ALL"
    )
    errors_by_code = {code: sorted(errors) for code, errors in sql_rows(query, folder)}
    rows = estimates.approx_error_quantiles(spark, folder).collect()
    assert {row[:3] for row in rows} == {
        (code, len(errors), errors[-1]) for code, errors in errors_by_code.items()
    }
    for row in rows:
        for pct in (50, 90, 99):
            assert_is_quantile(
                row[f"p{pct}_error"], errors_by_code[row.stock_code], pct / 100, 0.005
            )


def assert_best_sellers(estimates_df, totals, top_n, max_error):
    rows = estimates_df.orderBy("sales_rank").collect()
    all_units = sum(totals.values())
    assert [row.sales_rank for row in rows] == list(
        range(1, min(top_n, len(totals)) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.approx_quantity, row.stock_code))
    for row in rows:
        assert row.all_units == all_units
        assert (
            0 <= totals[row.stock_code] - row.approx_quantity <= max_error * all_units
        )
    top_codes = {row.stock_code for row in rows}
    max_excluded_total = max(totals[code] for code in totals.keys() - top_codes)
    assert max_excluded_total <= min(map(totals.get, top_codes)) + max_error * all_units


def test_top_products(spark, folder):
    query = "SELECT stock_code, sum(quantity)::BIGINT FROM sales GROUP BY ALL"
    totals = dict(sql_rows(query, folder))
    assert_best_sellers(
        estimates.approx_top_products(spark, folder), totals, 50, 0.0002
    )


@pytest.mark.parametrize("skewed", [True, False])
def test_top_products_when_cardinality_far_exceeds_sketch_size(
    spark, configure, skewed
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    rng = random.Random(6)
    sales_rows = [(str(code), 1) for code in range(6_000)]
    if skewed:
        sales_rows += [
            (str(int(rng.paretovariate(0.5))), rng.randint(1, 9)) for _ in range(6_000)
        ]
    rng.shuffle(sales_rows)
    totals = Counter()
    for code, quantity in sales_rows:
        totals[code] += quantity
    sales_df = spark.createDataFrame(sales_rows, "stock_code string, quantity long")
    assert_best_sellers(approx_best_sellers(sales_df, 10, 0.01), totals, 10, 0.01)
