import json
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import baselines, features, profiles, splits
from shelfcast.operators.features import Lookback
from shelfcast.plans.features import training_matrix
from tests.builders import add_files, day, make_df, seasonal_demand, series
from tests.compare import assert_rows_equal

FEATURES = "lag_1 lag_7 lag_28 rolling_mean_7 rolling_mean_28 day_of_week month series_id".split()


def demand(spark, rows):
    return make_df(spark, "daily_demand", rows)


def test_feature_windows_are_row_based_per_series_and_exclude_current_row(spark):
    units = {"B": [n * n for n in range(31)], "C": [1000 + n for n in range(29)]}
    rows = (
        series("A", range(28)) + series("B", units["B"], 3) + series("C", units["C"], 3)
    )
    expected = [
        (code, day(3 * n), values[n], values[n - 1], values[n - 7], values[n - 28])
        + (mean(values[n - 7 : n]), mean(values[n - 28 : n]))
        + (day(3 * n).weekday(), day(3 * n).month, series_id)
        for series_id, (code, values) in enumerate(units.items(), 1)
        for n in range(28, len(values))
    ]
    assert_rows_equal(features.build_feature_frame(demand(spark, rows[::-1])), expected)


def test_changed_day_only_affects_later_rows_in_same_series(spark):
    rows = seasonal_demand(2, 70)
    changed_rows = [(*key, n + 500 * (key == ["10000", day(35)])) for *key, n in rows]
    before, after = (
        set(
            features.build_feature_frame(demand(spark, table))
            .drop("units_sold")
            .collect()
        )
        for table in (rows, changed_rows)
    )
    assert {row[:2] for row in before - after} == {
        ("10000", day(n)) for n in range(36, 64)
    }


def test_features_exclude_same_day_measures(spark):
    daily_df = demand(spark, series("A", range(30))).withColumns(
        {"invoice_date": F.col("invoice_date").cast("string"), "revenue": F.lit(1.0)}
    )
    features_df = features.build_feature_frame(daily_df)
    assert features.feature_names(features_df) == FEATURES
    assert_rows_equal(features_df.select("invoice_date"), [(day(28),), (day(29),)])


def test_next_day_features_match_training_features(spark):
    lookback = Lookback(lags=(2,), means=(3, 9))
    rows = series("A", [5, 1, 8, 2, 7, 0])
    training_df = features.rows_with_full_lags(demand(spark, rows), lookback=lookback)
    assert_rows_equal(
        features.next_day_features(
            demand(spark, rows[:-1] + series("B", [1])), lookback
        ),
        training_df.filter(F.col("invoice_date") == day(5))
        .drop("units_sold")
        .collect(),
    )


def test_cutoff_date_is_derived_from_feature_frame_and_included_in_train(spark):
    rows = series("A", range(60)) + series("short", range(5), start=200)
    summary = splits.summarise_split(demand(spark, rows))
    assert_rows_equal(summary, [(day(59), day(31), 4, 28, 1, 1, 1, False)])


@pytest.mark.parametrize(
    "n_train, n_test, enough", [(99, 10, 0), (100, 9, 0), (100, 10, 1)]
)
def test_enough_data_requires_minimum_train_and_test_rows(
    spark, n_train, n_test, enough
):
    rows = series("A", range(28 + n_train)) + series("A", range(n_test), start=300)
    summary = splits.summarise_split(demand(spark, rows))
    assert_rows_equal(
        summary.select("n_train", "n_test", "enough_data"), [(n_train, n_test, enough)]
    )


def test_holdout_drift_requires_train_and_test_rows(spark):
    test_only_df = splits.split_frame(demand(spark, series("A", range(40))))
    assert profiles.holdout_drift(test_only_df).count() == 0


def test_rolling_means_match_for_integer_and_double_units(spark):
    int_df = demand(
        spark, series("A", [None if n % 9 == 4 else n**3 - 500 for n in range(45)])
    )
    double_df = int_df.withColumn("units_sold", F.col("units_sold").cast("double"))
    assert_rows_equal(
        features.with_features(double_df), features.with_features(int_df).collect()
    )


def test_series_are_classified_by_demand_frequency_and_variability(spark):
    rows = (
        series("smooth", [4, 5, 6])
        + series("erratic", [1, 1, 30])
        + series("once", [3, 0, -1])
    )
    rows += series("intermittent", [5, 0, 5, 0, 5]) + series(
        "lumpy", [1, 1, 30], every=7
    )
    actual = dict(
        profiles.classify_demand(demand(spark, rows))["stock_code", "pattern"].collect()
    )
    assert actual.pop("once") is None
    assert len(actual) == 4 and all(code == pattern for code, pattern in actual.items())


def test_spike_baseline_uses_only_preceding_days(spark):
    rows = series("A", [10] * 28 + [50, 50]) + series("slow", [0] * 28 + [4])
    assert_rows_equal(
        profiles.find_spikes(demand(spark, rows)), [("A", day(28), 50, 10.0, 5.0)]
    )


def test_recursive_baselines_clip_forecasts_but_not_actuals(spark):
    rows = (
        series("flat", [4] * 7)
        + series("dip", [-7, 7, 7, 7, 7, 7, 7])
        + series("new", [1] * 6)
    )
    assert_rows_equal(
        baselines.forecast_baselines(demand(spark, rows), horizon=2),
        [
            ("flat", 1, day(7), 4.0, 4.0),
            ("flat", 2, day(8), 4.0, 4.0),
            ("dip", 1, day(7), 0.0, 5.0),
            ("dip", 2, day(8), 7.0, 47 / 7),
        ],
    )


def test_training_matrix_is_partitioned_by_split_and_sorted(
    spark, tmp_path, many_partitions
):
    training_matrix(
        spark, add_files(tmp_path, daily_demand=seasonal_demand(9, 70)), str(tmp_path)
    )
    revision_dir = tmp_path / "training_matrix" / "revision=1"
    assert json.loads((revision_dir / "_features.json").read_text()) == {
        "features": FEATURES
    }
    for split, n_rows in [("train", 9 * 14), ("test", 9 * 28)]:
        part_files = sorted(revision_dir.glob(f"split={split}/*.parquet"))
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        keys = [(row["stock_code"], row["invoice_date"]) for row in rows]
        assert keys == sorted(keys) and len(keys) == n_rows
