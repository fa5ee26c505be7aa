import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from shelfcast.llm.parity_sketch import Sets, build_sketch_blocks
from shelfcast.llm.queries import near_duplicate_groups
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(rows):
    """Compute the expected components from the Jaccard similarity of every document pair."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def edited_text(rng, seed, n_words, n_edits):
    words = corpus.generate_words(seed, n_words)
    for _ in range(n_edits):
        words[rng.randrange(n_words)] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_at_similarity_threshold_share_a_blocking_key(percent):
    for size in [*range(1, 60)] * 3 + [191, 192, 193, 1_000]:
        words = [
            f"{random.Random(size).random()}-{n}" for n in range(size * 100 // percent)
        ]
        sets = Sets.of_texts(pa.array([" ".join(words[:size]), " ".join(words)]), 1)
        blocks = build_sketch_blocks(sets, percent)
        row_indices = blocks.rows.repeat(np.diff(blocks.offsets))
        assert set(blocks.keys[row_indices == 0]) & set(blocks.keys[row_indices == 1])


def test_components_match_brute_force_across_tiles(spark):
    rng = random.Random(4)
    texts = [edited_text(rng, 1, 120, rng.randrange(1, 4)) for _ in range(120)]
    texts += [
        edited_text(rng, seed, 20 + 7 * seed, rng.randrange(4))
        for seed in [*range(2, 30)] * 3
    ]
    texts += [
        f"{generate_text(40, 60)} {generate_text(50 + n, rng.randrange(4, 14))}"
        for n in range(40)
    ]
    texts += [
        generate_text(41, n_words) for n_words in (8, 9, 44, 54, 66, 83, 20_000, 24_000)
    ]
    texts += [
        None,
        "",
        " \n",
        " \n",
        "a b",
        "A\tB",
        "a b\0",
        "É",
        "é",
        "b a",
        *["x " * 50] * 20,
    ]
    rows = list(zip(rng.sample(range(-9, 9_000), len(texts)), texts))
    result_df = jaccard_components(make_df(spark, rows), tile_shingles=2_000)
    assert_rows_equal(result_df.drop("text"), brute_force_components(rows))


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    rows = [
        (1, "one"),
        (5, "one"),
        (5, "one"),
        (5, "two"),
        (7, "two"),
        (None, "one"),
        (None, "x"),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, rows + rows[:1]), "component_id"
    )
    result_df = jaccard_components(docs_df)
    corpus.assert_conflicting_columns_preserved(result_df)
    expected = [(doc_id, doc_id and 1) for doc_id, _ in rows + rows[:1]]
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "one"), (None, "one"), (None, "x")]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_components(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_percent"):
        jaccard_components(make_df(spark, []), min_percent=0)


def test_long_chain_forms_one_component(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)]
    result_df = connected_components(make_df(spark, edges, "a long, b long"))
    assert_rows_equal(result_df, [(node, 0) for node in range(1, 40)] + [(51, 50)])


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    rows = corpus.table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicate_groups(spark, str(data_root / "sf0.001")),
        brute_force_components(rows),
    )
