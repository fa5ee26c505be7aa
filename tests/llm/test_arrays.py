from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import arrays
from shelfcast.llm.parity_sketch import Sets, build_sketch_blocks

TEXTS = st.lists(st.text("aAé\0 \n\x0b\x1c", max_size=30), min_size=1, max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [text.encode().lower().split() for text in texts]
    hashes, offsets = arrays.word_hashes(pa.array(["skipped", *texts])[1:])
    assert np.diff(offsets).tolist() == [len(doc_words) for doc_words in words]
    pairs = set(zip(sum(words, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_every_non_blank_text_has_a_sketch_block(texts):
    blocks = build_sketch_blocks(Sets.of_texts(pa.array(texts), 5), 80)
    assert set(blocks.rows) == {
        i for i, text in enumerate(texts) if text.encode().split()
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_window_minima_and_hashes(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    values = np.array(values, np.uint64)
    assert arrays.window_minima(values, width).tolist() == [
        min(window) for window in windows
    ]
    hashes = arrays.window_hashes(values, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3], [4])]
    actual = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert actual == [[1], [2, 2, 2], [3], [4]]


def test_window_hashes_are_order_sensitive():
    windows = np.array([*product(range(3), repeat=8)], np.uint64)
    assert len(set(arrays.window_hashes(windows.ravel(), 8)[::8])) == len(windows)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=40))
def test_argsort_hashes_matches_stable_sort(keys):
    actual = arrays.argsort_hashes(np.array(keys, np.uint64)).tolist()
    assert actual == sorted(range(len(keys)), key=keys.__getitem__)
