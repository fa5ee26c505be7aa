"""Check that high-cardinality aggregations scale their partition count with the row count."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import audits, grouping, quality
from shelfcast.plans.merges import merge_daily_sales
from tests.builders import add_files, make_df, line, moment
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(grouping, "N_SLOTS", 128)


def get_repartition_count(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])


def test_aggregate_by_matches_group_by_for_uniform_and_skewed_keys(spark):
    df = spark.range(5_000).withColumn(
        "key", F.when(F.col("id") < 3_000, F.col("id") % 2_000)
    )
    result_df = grouping.aggregate_by(df, ["key"], F.sum("id"))
    assert 29 <= get_repartition_count(result_df) <= 31
    assert_rows_equal(result_df, df.groupBy("key").agg(F.sum("id")).collect())


def test_duplicate_audit_partitions_scale_with_row_count(spark):
    lines = [line(invoice=str(i % 2_000), quantity=2) for i in range(2_050)]
    result_df = audits.duplicate_demand_by_day(make_df(spark, "invoice_lines", lines))
    assert get_repartition_count(result_df) >= 21
    assert [row[2:] for row in result_df.collect()] == [(2_050, 4_100, 50, 100)]


def test_history_is_aggregated_and_written_with_bounded_partition_size(spark, tmp_path):
    lines = [
        line(invoice=str(i), invoice_ts=moment(0 if i else 90)) for i in range(1_000)
    ]
    data_dir = add_files(tmp_path / "data", invoice_lines=lines, line_batches=[])
    result_df = merge_daily_sales(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(result_df.select("n_orders"), [(1,), (999,)])
    part_files = (tmp_path / "out" / "daily_sales" / "orders").rglob("*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in part_files]
    assert len(row_counts) == 11 and max(row_counts) < 150


def test_unique_check_partitions_scale_with_row_count_unless_cardinality_is_low(spark):
    df = spark.range(2_050).select(
        *[(F.col("id") % n).alias(f"of_{n}") for n in (3, 2_000)]
    )
    low_card_check, high_card_check = (
        quality.Unique("rows", name) for name in df.columns
    )
    assert get_repartition_count(quality.find_duplicate_keys(df, high_card_check)) >= 21
    assert quality.find_duplicate_keys(df, low_card_check).rdd.getNumPartitions() == 1
    assert quality.run_checks(
        {"rows": df}, [low_card_check, high_card_check]
    ).failures == {low_card_check: 3, high_card_check: 50}
