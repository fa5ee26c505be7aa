import json
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.forecasting.registry import CHALLENGER_SCHEMA, ModelRegistry
from shelfcast.operators import succession
from shelfcast.operators.promotion import evaluate_challengers
from shelfcast.plans import promotion
from shelfcast.session import create_local_df
from shelfcast.storage import revisions
from tests.builders import add_files
from tests.compare import assert_equals_sql, assert_rows_equal


def report(mae, trained_at=0):
    return json.dumps({"mae": mae, "trained_at": trained_at})


def make_challengers_df(spark, rows):
    records = [
        dict(zip(["model_key", "run_id", "mae", "model_path"], row)) for row in rows
    ]
    return create_local_df(spark, records, CHALLENGER_SCHEMA)


def test_promotion_requires_at_least_one_percent_gain(spark):
    cases = {
        (None, 12.0): "first",
        (10.0, 8.0): "win",
        (10.0, 9.9): "win",
        (10.0, 9.95): "loss",
        (3.0, 2.97): "loss",
        (5.0, 9.0): "loss",
        (0.0, 0.0): "loss",
    }
    runs = [(str(n), n, mae) for n, (_, mae) in enumerate(cases)]
    champions = [
        (str(n), None, mae) for n, (mae, _) in enumerate(cases) if mae is not None
    ]
    decisions_df = evaluate_challengers(
        make_challengers_df(spark, runs), make_challengers_df(spark, champions)
    )
    rows = decisions_df.orderBy("run_id").collect()
    assert [row.outcome for row in rows] == list(cases.values())
    assert [row.promoted for row in rows] == [
        outcome != "loss" for outcome in cases.values()
    ]
    assert "no champion" in rows[0].reason.lower()
    assert all(part in rows[3].reason for part in ("9.95", "10.0", "0.50%", "1.0%"))


def test_unusable_runs_and_champions_are_reported(spark, tmp_path):
    data_dir = add_files(
        tmp_path,
        challenger_reports=[
            (1, "a", report(1)),
            (2, "a", "{"),
            (2, "a", "{"),
            (3, "A", report(1)),
        ],
        champion_records=[("A", "{}")],
    )
    assert_rows_equal(
        promotion.promotion_gate(spark, data_dir, data_dir).select("run_id"), [(1,)]
    )
    unusable_df = revisions.read_parquet(spark, f"{data_dir}/unusable_reports")
    assert_rows_equal(unusable_df, [(2, "a", "{"), (None, "A", "{}")])


def test_registry_retains_old_versions_and_does_not_version_rejected_runs(
    spark, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    for run in [("m", 1, 5.0, "one"), ("m", 2, 9.0, "two"), ("m", 3, 4.0, None)]:
        registry.gate(make_challengers_df(spark, [run]))
    rerun_df = registry.gate(make_challengers_df(spark, [("m", 3, 4.0, None)]))

    assert_rows_equal(rerun_df.select("outcome", "champion_mae"), [("win", 5.0)])
    assert_rows_equal(
        registry.decisions().select("run_id", "promoted"), [(1, 1), (2, 0), (3, 1)]
    )
    assert_rows_equal(registry.versions().select("version", "run_id"), [(1, 1), (2, 3)])
    assert_rows_equal(registry.champions().select("mae", "model_path"), [(4.0, "one")])
    assert len(list(tmp_path.glob("decisions/change=*"))) == 3


def test_recovery_from_failure_between_decision_and_promotion_is_idempotent(
    spark, tmp_path
):
    data_dir = add_files(
        tmp_path / "data",
        challenger_reports=[
            (1, "a", report(1, 9)),
            (2, "a", report(7, 8)),
            (3, "b", report(3)),
        ],
        champion_records=[("a", report(2), "old")],
    )
    out_dir = tmp_path / "out"
    promotion.apply_promotions(spark, data_dir, str(out_dir))
    (
        out_dir / "registry" / "versions" / "change=1" / "revision=1" / "_SUCCESS"
    ).unlink()
    for _ in range(2):
        result_df = promotion.apply_promotions(spark, data_dir, str(out_dir))
        assert_equals_sql(result_df, promotion.apply_promotions, data_dir)
    versions = (
        ModelRegistry(spark, str(out_dir / "registry"))
        .versions()
        .select("model_key", "version")
    )
    assert_rows_equal(versions, [("a", 0), ("a", 1), ("b", 1)])


@pytest.mark.parametrize(
    "job", [promotion.promotion_replay, promotion.promotion_threshold_sweep]
)
def test_replays_match_sql_for_long_and_edge_case_histories(
    spark, tmp_path, many_partitions, job
):
    rng = random.Random(8)
    histories = {
        "improving": [round(100 - n / 5 + rng.uniform(-2, 2), 1) for n in range(400)],
        "creeping": [10 * 0.997**n for n in range(100)],
        "flat": [5.0] * 60,
        "zeros": [rng.choice([0, 1, 2, 3, 4, 5]) for _ in range(150)],
        "mostly zeros": [rng.choice([0, 0, 0, -1, 2]) for _ in range(150)],
        "negative": [rng.uniform(-1, 9) for _ in range(150)],
    }
    runs = [
        (key, report(mae, n // 2))
        for key in histories
        for n, mae in enumerate(histories[key])
    ]
    data_dir = add_files(
        tmp_path,
        challenger_reports=[
            (n, *run) for n, run in enumerate(rng.sample(runs, len(runs)))
        ],
        champion_records=[("improving", report(90)), ("negative", report(-2))],
    )
    assert_equals_sql(job(spark, data_dir), job, data_dir)


def test_ties_create_new_versions_when_threshold_is_zero(spark, tmp_path):
    maes = [5.0, 5.0, 6.0, 5.0, 4.0, 4.0]
    runs = [(n, "m", report(mae, n)) for n, mae in enumerate(maes)]
    data_dir = add_files(tmp_path, challenger_reports=runs, champion_records=[])
    replay_df = promotion.promotion_replay(spark, data_dir, min_gain_pct=0)
    assert_rows_equal(
        replay_df.select("run_id", "version"), enumerate([1, 2, 2, 3, 4, 5])
    )


@pytest.mark.parametrize("mae", ["1 + rand(1)", "2.5D", "0D"])
def test_runs_for_hot_model_key_are_pruned_before_sequential_step(
    spark, many_partitions, mae
):
    runs_df = spark.range(50_000).selectExpr(
        "'m' AS model_key", "id AS run_id", f"{mae} AS mae"
    )
    ordered_runs = succession.order_usable_runs(
        runs_df, make_challengers_df(spark, []), succession.FILING_ORDER
    )
    assert ordered_runs.n_ranges == 8
    assert succession.promotion_candidates(ordered_runs).count() < 200


def test_runs_between_zero_maes_are_split_into_independent_segments(
    spark, many_partitions
):
    mae_expr = "if(id % 50 = 0, 0, 1 + rand(1)) AS mae"
    runs_df = spark.range(50_000).selectExpr(
        "'m' AS model_key", "id AS run_id", mae_expr
    )
    ordered_runs = succession.order_usable_runs(
        runs_df, make_challengers_df(spark, []), succession.FILING_ORDER
    )
    segment_sizes = dict(
        succession.promotion_candidates(ordered_runs)
        .groupBy("stretch")
        .count()
        .collect()
    )
    assert segment_sizes.pop(None) < 200 and len(segment_sizes) == ordered_runs.n_ranges


def test_block_pruning_avoids_full_scan_for_steadily_improving_model(
    spark, many_partitions
):
    n_runs = 200_000
    thresholds = succession.SWEEP_THRESHOLDS
    mae_expr = "100 - id / 1e4 AS mae"
    runs_df = spark.range(n_runs).selectExpr(
        "'m' AS model_key", "id AS run_id", mae_expr
    )
    ordered_runs = succession.order_usable_runs(
        runs_df, make_challengers_df(spark, []), succession.FILING_ORDER
    )
    blocks_df = succession.build_non_increasing_blocks(
        succession.promotion_candidates(ordered_runs)
    )
    pruned_df = succession.prune_block_steps(blocks_df, thresholds)
    assert (
        sum(pruned_df.agg(F.count("*"), F.sum(F.size("steps"))).first()) < 0.05 * n_runs
    )

    expected = []
    for threshold in thresholds:
        champion_id = 0
        champion_mae = 100.0
        n_promotions = 1
        for run_id in range(1, n_runs):
            if 100 * (1 - (100 - run_id / 1e4) / champion_mae) >= threshold:
                champion_id = run_id
                champion_mae = 100 - run_id / 1e4
                n_promotions = n_promotions + 1
        expected.append((threshold, champion_id, champion_mae, n_promotions))
    result_df = succession.final_champions(ordered_runs, thresholds)
    assert_rows_equal(
        result_df.select("min_gain_pct", "run_id", "mae", "n_promotions"), expected
    )
