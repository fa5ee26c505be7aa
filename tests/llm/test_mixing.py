import math
import random
from collections import Counter

import pytest

from shelfcast.llm.mixing import (
    schedules_by_source,
    round_robin_schedules,
    expand_in_training_order,
    plan_mix,
)
from shelfcast.llm.queries import CURRICULUM, curriculum_mix
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text, split_words

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(sizes)
    assert len(plan) == len(rows)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        assert all(0 <= position <= 1 for position in row.positions)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, configure):
    rng = random.Random(2)
    sources = [None, "", "B", "a", "hot", "hot", "hot", "hot", "é", "￿", "😀"]
    rows = [
        (i, generate_text(i, rng.randrange(40)), rng.choice(sources))
        for i in range(300)
    ]
    rows += [
        (None, generate_text(1, 9), "a"),
        (301, None, "empty"),
        (302, generate_text(2, 5_000), "hot"),
    ]
    rows += rows[:20]
    plan = plan_mix(
        make_df(spark, rows, SOURCE_DOC_SCHEMA), round_robin_schedules(CURRICULUM)
    ).collect()
    assert_meets_targets(plan, rows)
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(
        plan_mix(
            make_df(spark, rows[::-1], SOURCE_DOC_SCHEMA),
            round_robin_schedules(CURRICULUM),
        ),
        plan,
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    rows = [
        (i, "one two", source) for source in ("rising", "late", "out") for i in range(4)
    ]
    schedule = schedules_by_source({"rising": (0, 2), "late": (0, 0, 4)})
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, rows, SOURCE_DOC_SCHEMA), "size", "position"
    )
    plan_df = plan_mix(docs_df, schedule, budget=1, max_epochs=1)
    ordered_df = expand_in_training_order(plan_df)
    corpus.assert_conflicting_columns_preserved(ordered_df)
    roots = [math.sqrt((i + 0.5) / 4) for i in range(4)]
    expected = sorted(
        [(x, "rising") for x in roots] + [(0.5 + x / 2, "late") for x in roots]
    )
    actual = [(row.position, row.source) for row in ordered_df.collect()]
    assert actual == [
        (pytest.approx(position), source) for position, source in expected
    ]
    assert "Python" not in corpus.physical_plan(ordered_df)


def test_handles_empty_input_and_blank_text(spark):
    assert (
        plan_mix(
            make_df(spark, [], SOURCE_DOC_SCHEMA), round_robin_schedules([(1,)])
        ).collect()
        == []
    )
    plan_df = plan_mix(
        make_df(spark, [(1, " ", "a")], SOURCE_DOC_SCHEMA),
        round_robin_schedules([(1,)]),
    )
    assert_rows_equal(plan_df, [(1, " ", "a", 0, 0, 0.0, 0, [])])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        round_robin_schedules([(1, -1)])


def test_curriculum_mix_query_meets_targets(spark, data_root):
    rows = corpus.table_rows(
        data_root / "sf0.01", "documents", "doc_id", "text", "source"
    )
    assert_meets_targets(
        curriculum_mix(spark, str(data_root / "sf0.01")).collect(), rows
    )


def test_unused_text_column_is_pruned_before_shuffle(spark, data_root, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = corpus.physical_plan(curriculum_mix(spark, str(data_root / "sf0.001")))
    assert "text".encode().hex() not in plan
