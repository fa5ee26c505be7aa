import random
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import substring_dedup
from shelfcast.llm.chaining import GAP_COST, Match, align, find_chains
from shelfcast.llm.frames import NULL_ID_SENTINEL
from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.seed_matches import (
    NO_POSITION,
    SEED_DTYPE,
    _resolve_first_occurrences,
)
from shelfcast.llm.substring_dedup import remove_passages
from shelfcast.storage.scratch import shared_folder
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text


def test_first_chain_matches_brute_force_best_score():
    def score(chain):
        steps = [(b.at - a.at, b.source_at - a.source_at) for a, b in pairwise(chain)]
        if any(min(step) <= 0 for step in steps):
            return 0
        return len(chain) - GAP_COST * sum(sum(step) - 2 for step in steps)

    rng = random.Random(10)
    for _ in range(100):
        matches = sorted(
            {Match(rng.randrange(40), rng.randrange(40), 1) for _ in range(9)}
        )
        subsets = (chain for n in range(1, 10) for chain in combinations(matches, n))
        assert score(next(find_chains(matches, 1, 99))) == pytest.approx(
            max(map(score, subsets))
        )


def test_aligns_edit_in_long_repetitive_match_without_shifting():
    source = np.zeros(200_000, np.uint32)
    words = np.where(np.arange(len(source)) == 7, 1, source)
    assert align(words, source, [Match(0, 0, 199_990)]) == [
        (0, 0, 7),
        (8, 8, 199_982),
        (199_990, 199_990, 10),
    ]


def test_removes_only_exact_edited_and_moved_duplicate_passages(spark):
    first = corpus.generate_words(1, 200)
    second = generate_text(2, 80)
    common = generate_text(3, 51)
    edited = " ".join(
        [*first[:40], "new words", *first[40:90], "x", *first[91:150], *first[153:]]
    )
    texts = {
        f"start {' '.join(first)} middle {second} end {common}": None,
        f"one\n{edited} two": "one\ntwo",
        # "five" replaces "middle" in the source, so it counts as an edit within a single passage.
        f" three {second.replace('k', 'K')} four {edited} five {second}": " three four ",
        f"short {' '.join(first[:49])} quote": None,
        generate_text(4, 30_000): None,
        generate_text(4, 30_000) + " more": "more",
        "ha " * 5_000: None,
        "ha " * 5_000 + "!": "!",
        "": None,
    }
    texts |= {f"left{n} {common} right{n}": f"left{n} right{n}" for n in range(600)}
    actual = (
        remove_passages(make_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in actual] == [
        deduped or text for text, deduped in texts.items()
    ]
    assert (actual[1].n_words, actual[1].n_removed) == (201, 199)
    assert actual[1].passages == [(1, 200, 1, 201, 196, 0)]


def replace_every_nth_word(words, step):
    """Simulate edits by replacing every ``step``th word."""
    return [
        f"edit{i}" if i % step == step - 1 else word for i, word in enumerate(words)
    ]


def get_removed_counts(spark, texts):
    result_df = remove_passages(make_df(spark, enumerate(map(" ".join, texts))))
    return [row.n_removed for row in result_df.orderBy("doc_id").collect()]


def test_detects_duplicate_despite_fragments_before_and_between_copies(spark):
    texts, expected = [], []
    for seed in range(24):
        passage = corpus.generate_words(seed, 55)
        fragments = [passage[:45], passage[10:]] * (1 if seed % 2 else 12)
        texts += [
            *fragments,
            passage,
            *fragments,
            passage if seed % 3 else replace_every_nth_word(passage, 8),
        ]
        expected += [0] * (2 * len(fragments) + 1) + [55]
    texts += [["ha"] * n for n in (20, 77, 20, 77)]
    assert get_removed_counts(spark, texts) == [*expected, 0, 0, 0, 77]


def test_detects_duplicate_despite_fragments_in_source_document(spark):
    texts = []
    for seed in range(24):
        passage = corpus.generate_words(seed, 55)
        source = []
        for n, fragment in enumerate(
            [passage[:45], passage[10:]] * (1 if seed % 2 else 12)
        ):
            source += [
                *fragment,
                *[f"own{seed}-{n}-{i}" for i in range(300 if seed % 4 else 3)],
            ]
        duplicate = passage if seed % 3 else [*passage[:27], "new", *passage[27:]]
        texts += [source + passage, duplicate]
    assert get_removed_counts(spark, texts) == [
        n % 2 * len(text) for n, text in enumerate(texts)
    ]


def test_removes_densely_edited_passages(spark):
    texts = []
    cases = [(59, 10), (55, 8), (55, 7), (97, 7), (53, 6), (54, 5), (52, 10)]
    for seed, (n_words, step) in enumerate(cases * 30):
        passage = corpus.generate_words(seed, n_words)
        texts += [passage, replace_every_nth_word(passage, step)]
    # This duplicate has five consecutive matching words only at its end.
    passage = corpus.generate_words(1_000, 55)
    texts += [passage, replace_every_nth_word(passage[:50], 5) + passage[50:]]
    assert get_removed_counts(spark, texts) == [
        n % 2 * len(text) for n, text in enumerate(texts)
    ]


def test_handles_nulls_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (None, generate_text(1, 60)),
        (2, None),
    ]
    result_df = remove_passages(
        corpus.with_conflicting_columns(make_df(spark, rows), "passages", "cut")
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "kept_text"), [*rows[:2], (None, ""), (2, None)]
    )
    assert remove_passages(make_df(spark, [])).collect() == []


def test_aligns_passage_once_for_duplicate_rows(spark, monkeypatch):
    n_aligned = spark.sparkContext.accumulator(0)
    align_chains = substring_dedup._align_chains

    def align_and_count(batches, settings):
        for batch in batches:
            n_aligned.add(len(batch))
            yield from align_chains([batch], settings)

    monkeypatch.setattr(substring_dedup, "_align_chains", align_and_count)
    rows = [(1, generate_text(1, 60)), (2, f"own {generate_text(1, 60)}")] * 50
    result_df = remove_passages(make_df(spark, rows)).select("doc_id", "kept_text")
    assert_rows_equal(result_df, [rows[0], (2, "own ")] * 50)
    assert n_aligned.value == 1


def test_query_removes_all_exact_duplicate_passages_and_preserves_clean_documents(
    spark, data_root
):
    def get_ngrams(words, width):
        return [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    data_dir = data_root / "sf0.01"
    rows_by_id = {
        row.doc_id: row for row in repeated_passages(spark, str(data_dir)).collect()
    }
    seen = set()
    for doc_id, text in sorted(
        corpus.table_rows(data_dir, "documents", "doc_id", "text")
    ):
        words = (text or "").encode().lower().split()
        removed = {
            pos
            for passage in rows_by_id[doc_id].passages
            for pos in range(passage.start, passage.end)
        }
        long_hashes, short_hashes = (
            [*map(hash, get_ngrams(words, width))] for width in (50, 10)
        )
        assert all(
            {pos, pos + 49} <= removed
            for pos, ngram_hash in enumerate(long_hashes)
            if ngram_hash in seen
        )
        assert not removed or not seen.isdisjoint(short_hashes)
        seen.update(long_hashes, short_hashes)


def test_retains_only_passages_checkpoint(spark):
    docs_df = make_df(spark, [(i, generate_text(1, 60)) for i in range(12)])
    scratch_dir = Path(shared_folder(spark))
    existing_checkpoints = set(scratch_dir.glob("*/rdd-*"))
    result_df = remove_passages(docs_df)
    assert len(set(scratch_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"),
        [(i, 60 if i else 0) for i in range(12)],
    )


def test_each_partition_receives_all_seed_positions_from_first_document():
    partitions = {
        3: [
            (1, 5, 0, 2),
            (2, NULL_ID_SENTINEL, NULL_ID_SENTINEL, NO_POSITION),
            (3, NULL_ID_SENTINEL, NULL_ID_SENTINEL, NO_POSITION),
        ],
        8: [(1, 4, 7, 0), (1, 4, 7, 9), (2, NULL_ID_SENTINEL, 6, 1)],
        9: [(1, 4, 8, 3)],
    }
    serialized = [
        np.array(records, SEED_DTYPE).tobytes() for records in partitions.values()
    ]
    resolved = _resolve_first_occurrences(
        pa.table({"of_lane": list(partitions), "holders": serialized})
    ).to_pylist()
    actual = {
        row["of_lane"]: np.frombuffer(row["holders"], SEED_DTYPE).tolist()
        for row in resolved
    }
    assert actual == {3: partitions[8], 8: partitions[8], 9: partitions[8][:2]}
