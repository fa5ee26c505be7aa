"""Test that jobs with a SQL equivalent match it on typical, edge-case and adversarial data."""

import pytest

from shelfcast.equivalent_sql import has_sql
from shelfcast.jobs import JOBS
from shelfcast.operators import broadcasts
from tests.compare import assert_equals_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_data(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_equals_sql(JOBS[name](spark, str(data_dir)), JOBS[name], data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_ties_hot_keys_and_extreme_values(spark, hostile_data, name):
    assert_equals_sql(JOBS[name](spark, str(hostile_data)), JOBS[name], hostile_data)


@pytest.mark.parametrize(
    "name", ["product_ranking", "feature_frame", "promotion_replay"]
)
def test_matches_sql_after_losing_shuffle_output_and_cached_blocks(
    spark, odd_data, name, many_partitions
):
    result_df = JOBS[name](spark, str(odd_data))
    result_df.collect()
    sc = spark.sparkContext
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist()
    assert_equals_sql(result_df, JOBS[name], odd_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_input_query_plans(
    spark, odd_data, name, configure, many_partitions, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    result_df = JOBS[name](spark, str(odd_data))
    assert_equals_sql(result_df, JOBS[name], odd_data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
