"""NumPy helpers for processing Arrow batches within a task.

Operations are vectorized across texts: their bytes are concatenated in ``data``, and text ``i`` is
the segment ``data[offsets[i]:offsets[i + 1]]``. Words and hashes use the same layout.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Small enough that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_boundary[1:-1])
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def is_in(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, but faster when ``test_values`` is much smaller than ``values``."""
    if len(test_values) == 0:
        return np.zeros(len(values), bool)
    test_values = np.sort(test_values)
    return test_values.take(test_values.searchsorted(values), mode="clip") == values


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uint64 keys. Fastest when they are uniformly distributed.

    A value sort is much faster than an argsort, so each index is packed into its key's low bits.
    A second sort fixes the order of the few keys that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    ordered = keys[order]
    return (
        order[ordered.argsort(kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


def batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield segment index ranges covering at most ``limit`` elements, or one oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy ``data`` and its ``offsets`` for a string or binary array without nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for start, end in batch_ranges(get_byte_buffers(batch["text"])[1], limit):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same key are in the same batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(*[batch[key].to_numpy() for key in keys])[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` elements. Each input value spans ``covered`` elements."""
    values = values[: max(0, len(values) - covered + 1)]
    while covered < width:
        step = min(covered, width - covered)
        # Vary the multiplier by step; otherwise permutations of elements after zeros could collide.
        left = values[:-step] * np.uint64(pow(int(MIX_MULTIPLIER_1), covered, 2**64))
        left ^= left >> np.uint64(32)
        left += values[step:]
        values, covered = left, covered + step
    return values * MIX_MULTIPLIER_2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` elements."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in ``data``."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (in_word & ~continues_word[:-1]).nonzero()[0], (
        in_word & ~continues_word[1:]
    ).nonzero()[0] + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offset into the hashes."""
    data, offsets = get_byte_buffers(texts)
    starts, ends = word_bounds(data, offsets)
    is_upper = data - np.uint8(ord("A")) <= ord("Z") - ord("A")
    lowercased = uint64_windows(
        data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    )

    def hash_blocks(block_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        bytes_left = (word_ends - block_starts).view(np.uint64)
        excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(
            bytes_left, np.uint64(8)
        )
        return mix64(
            (lowercased[block_starts] << excess_bits) + bytes_left * GOLDEN_GAMMA
        )

    # A word's hash is the sum of its 8-byte block hashes. Most words fit in a single block.
    hashes = hash_blocks(starts, ends)
    long_words = (ends - starts > 8).nonzero()[0]
    n_extra = (ends[long_words] - starts[long_words] - 1) >> 3
    word_idx = long_words.repeat(n_extra)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + 8 * concat_ranges(1, n_extra), ends[word_idx]),
    )
    return hashes, np.searchsorted(starts, offsets)
