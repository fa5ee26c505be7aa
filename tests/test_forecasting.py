"""Fitted tree models have no exact expected output, so check holdout accuracy and invariants."""

import inspect
import json
import time
from statistics import correlation, mean

import pytest
from shelfcast.forecasting.importance import permute_features
from tests.builders import make_df, line, moment, series

pytestmark = pytest.mark.fits


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def mae(rows, forecast_col):
    return mean(abs(row.units_sold - row[forecast_col]) for row in rows)


def test_permutes_single_feature_across_all_partitions(spark, many_partitions):
    demand_df = make_df(spark, "daily_demand", series("A", range(400)))
    features_df = demand_df.withColumns(
        {"a": demand_df.units_sold, "b": demand_df.units_sold}
    )
    permuted = (
        permute_features(features_df, ("a", "b"), seed=1)
        .filter("feature = 'a'")
        .collect()
    )
    assert sorted(row.a for row in permuted) == list(range(400))
    assert all(row.b == row.units_sold for row in permuted)
    assert (
        abs(correlation([row.a for row in permuted], [row.b for row in permuted])) < 0.2
    )
