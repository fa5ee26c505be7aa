"""Tests for physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import JOBS
from shelfcast.operators import features, marts
from shelfcast.operators.broadcasts import MAX_BROADCAST_CODES, is_broadcastable
from shelfcast.plans.inputs import read_sales, read_series
from shelfcast.sources.mirrors import mirror_rows
from shelfcast.sources.tables import read_table
from shelfcast.storage.changes import KeyedTable
from tests.builders import add_files, make_archive, delivery_rows, line
from tests.scans import recorded_scans


@pytest.fixture
def folder(data_root, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return str(data_root / "sf0.001")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_are_pushed_down_without_shuffle(spark, folder):
    plan = get_executed_plan(read_sales(spark, folder))
    assert "Exchange" not in plan
    for predicate in (
        "GreaterThan(quantity,0)",
        "GreaterThan(price,0.0)",
        "StartsWith(invoice,C)",
    ):
        assert predicate in plan


def test_training_mart_shuffles_only_aggregates_and_prunes_description(spark, folder):
    plan = get_executed_plan(marts.training_mart(read_sales(spark, folder)))
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan
    assert "description" not in plan
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    assert set(shuffle_inputs) == {"HashAggregate"}


def test_top_products_are_not_broadcast_above_limit(spark, folder):
    mart = marts.training_mart(read_sales(spark, folder), MAX_BROADCAST_CODES + 1)
    assert "Broadcast" not in get_executed_plan(mart)


def test_product_dimension_uses_partial_window_group_limit(spark, folder):
    plan = get_executed_plan(marts.product_dimension(read_sales(spark, folder)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lags_and_rolling_means_share_one_window(spark, folder):
    plan = get_executed_plan(features.rows_with_full_lags(read_series(spark, folder)))
    assert (plan.count("Window ["), plan.count("Sort ["), plan.count("Exchange ")) == (
        1,
        1,
        2,
    )


def test_csv_parsing_avoids_python_udfs_and_shuffles(spark, folder):
    plan = get_executed_plan(mirror_rows(read_table(spark, folder, "mirror_files")))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_is_broadcastable_enforces_byte_size_limit(spark):
    def make_text_df(length):
        return spark.range(100).select(F.repeat(F.lit("x"), length).alias("text"))

    assert is_broadcastable(make_text_df(10)) and not is_broadcastable(
        make_text_df(1_000_000)
    )


def test_lookup_filters_rows_before_shuffle(spark, folder, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for change_id in range(3):
        table.upsert(spark.range(100), change_id)
    plan = get_executed_plan(table.lookup(spark.range(2), before=3))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    "name, path, n_scans",
    [
        ("build_marts", "invoice_lines", 2),
        ("rebuild_marts_gated", "raw/transactions", 4),
        ("quality_report", "invoice_lines", 2),
        ("weekly_retrain", "invoice_lines", 1),
        ("weekly_retrain", "raw/transactions", 2),
        ("ingest_with_fallback", "workbook_archives", 1),
    ],
)
def test_largest_input_has_no_redundant_scans(spark, tmp_path, name, path, n_scans):
    data_dir = add_files(
        tmp_path,
        invoice_lines=[line()],
        line_batches=[],
        mirror_files=delivery_rows([None]),
        workbook_archives=delivery_rows([make_archive({"A": []})]),
    )
    with recorded_scans(spark, path) as scans:
        JOBS[name](spark, data_dir).collect()
    assert len(scans) == n_scans
