"""Tests for scoring logged predictions against actuals."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import scoring
from shelfcast.operators.series import aggregate_daily_demand
from tests.builders import day, make_df, series
from tests.compare import assert_rows_equal

NAN = float("nan")


def score_forecast_log(spark, log_rows):
    actuals = make_df(spark, "daily_demand", series("A", [10] * 4))
    return scoring.join_actuals(make_df(spark, "forecast_log", log_rows), actuals)


def test_scores_only_distinct_finite_predictions_with_actuals(spark):
    log_rows = [(1, "A", day(0), -3.0, NAN)] * 2 + [(2, "A", day(0), 4.0, -1.0)]
    log_rows += [
        (1, "A", day(1), NAN, 1.0),
        (1, "A", day(9), 1.0, 1.0),
        (1, "a", day(0), 1.0, 1.0),
    ]
    scored_df = score_forecast_log(spark, log_rows).select(
        "eval_id", "prediction", "champion_prediction", "units_sold"
    )
    assert_rows_equal(scored_df, [(1, 0.0, None, 10), (2, 4.0, 0.0, 10)])


def test_significance_requires_consistent_error_difference_over_enough_days(spark):
    # The champion's absolute error is 6 every day.
    cases = [
        ([3, 4, 3, 4], True, "challenger"),
        ([0, 7, 7, 7], True, None),
        ([7, 8, 7, 8], False, "champion"),
        ([1], True, None),
        ([4, 2], True, None),
        ([1] * 2, True, None),
        ([1] * 28, True, "challenger"),
        ([6] * 28, False, None),
    ]
    log = [
        (eval_id, "A", day(day_offset), 10.0 + error, 16.0)
        for eval_id, (errors, *_) in enumerate(cases)
        for day_offset, error in enumerate(errors)
    ]
    log = make_df(
        spark, "forecast_log", [*log, (8, "A", day(0), 9.0), (9, "B", day(0), 9.0, 1.0)]
    )
    actuals = make_df(spark, "daily_demand", series("A", [10] * 28))
    rows = sorted(
        scoring.paired_comparison(scoring.join_actuals(log, actuals), log).collect()
    )
    cases += [([], True, None), ([], False, None)]
    expected = [(len(errors), *outcome) for errors, *outcome in cases]
    assert [(row.n_days, row.promoted, row.clearly_better) for row in rows] == expected
    assert (rows[4].lead, rows[4].lead_needed) == pytest.approx((3, 12.706))


def test_join_actuals_splits_skewed_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = spark.range(50_000).select(
        F.col("id").alias("eval_id"),
        (F.col("id") % 2).cast("string").alias("stock_code"),
        F.date_add(F.lit(day(0)), (F.col("id") % 2).cast("int")).alias("invoice_date"),
        F.col("id").cast("double").alias("prediction"),
        F.lit(1.0).alias("champion_prediction"),
    )
    demand_df = make_df(spark, "daily_demand", [("0", day(0), 3), ("1", day(1), 4)])
    joined_df = scoring.join_actuals(log_df, aggregate_daily_demand(demand_df))
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
