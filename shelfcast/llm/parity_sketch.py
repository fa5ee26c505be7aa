"""Vectorized parity sketches of shingle sets, computed within a task.

Each shingle flips one bit of a sketch, so the Hamming distance between two sketches is at most the
size of their sets' symmetric difference. The sketch is used in two forms:

- For the join, it has one bit per 64-bit hash and is split into equal blocks. Each block is keyed
  by the XOR of the positions of its set bits, so unrelated sets do not collide by chance.
- For candidate filtering, it is folded to a few bits per shingle and compared by Hamming distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm import arrays

FOLDED_BITS_PER_SHINGLE = 8


class Sets(NamedTuple):
    """Sorted sets of shingle hashes, stored as a flat array with offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        """Build each text's set of ``width``-word shingles; shorter non-empty texts get one."""
        words, offsets = arrays.word_hashes(texts)
        n_words = np.diff(offsets)
        padded = np.insert(words, offsets[1:].repeat(width - 1), 0)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = offsets[:-1] + (width - 1) * np.arange(len(n_words))
        windows = arrays.window_hashes(padded, width)
        shingles = arrays.mix64(windows[arrays.concat_ranges(starts, n_shingles)])
        offsets = arrays.lengths_to_offsets(n_shingles)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct = arrays.run_offsets(shingles, arrays.segment_ids(offsets))
        return cls(shingles[distinct[:-1]], distinct.searchsorted(offsets))

    @classmethod
    def of_binaries(cls, packed: pa.Array) -> "Sets":
        """Deserialize one set from each binary value."""
        data, offsets = arrays.get_byte_buffers(packed)
        return cls(data.view(np.uint64), offsets // 8)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def members(self, row: int) -> np.ndarray:
        """Return the shingles of the set at index ``row``."""
        return self.shingles[self.offsets[row] : self.offsets[row + 1]]


class SketchBlocks(NamedTuple):
    """Join keys of sketch blocks, with one entry for each size band that a set belongs to.

    Entry ``i`` belongs to set ``rows[i]`` and has the keys ``keys[offsets[i]:offsets[i + 1]]``, one
    per non-empty block. A similar set in that band is missing at most ``slack[i]`` of them.
    """

    rows: np.ndarray
    slack: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray


def build_sketch_blocks(sets: Sets, percent: int) -> SketchBlocks:
    """Build blocks so that any two sets with Jaccard similarity >= ``percent`` share a key.

    Band b splits the sketch into 2**b blocks, a third more than the number of shingles by which its
    sets can differ from a similar set. Two sets are joined in the larger set's band, where the
    pigeonhole principle guarantees an equal block. Empty blocks get no key, as they would match
    unrelated sets. A set with too few non-empty blocks is also added to a fallback band of
    single-bit blocks, where it is joined with similar sets.
    """

    def get_slack(sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - percent) // percent

    def get_band(sizes: np.ndarray) -> np.ndarray:
        return np.frexp(-(-4 * get_slack(sizes) // 3))[1].astype(np.int64)

    sizes = sets.sizes
    n_bands = (get_band(sizes * 100 // percent) - get_band(sizes) + 1) * (sizes > 0)
    rows = np.arange(len(sizes)).repeat(n_bands)
    bands = (
        arrays.concat_ranges(get_band(sizes), n_bands)
        .view(np.uint64)
        .repeat(sizes[rows])
    )
    bits = sets.shingles[arrays.concat_ranges(sets.offsets[rows], sizes[rows])]
    entry_offsets = arrays.lengths_to_offsets(sizes[rows])

    # Prefix the block index with a 1 bit to make block IDs unique across bands.
    block_ids = (bits >> np.uint64(1) | np.uint64(1 << 63)) >> (np.uint64(63) - bands)
    bounds = arrays.run_offsets(block_ids, arrays.segment_ids(entry_offsets))
    keys = (
        np.bitwise_xor.reduceat(bits, bounds[:-1])
        + block_ids[bounds[:-1]] * arrays.GOLDEN_GAMMA
    )
    n_keys = np.diff(bounds.searchsorted(entry_offsets))

    sparse = np.unique(rows[n_keys <= get_slack(sizes[rows])])
    rows = np.append(rows, sparse)
    keys = np.append(
        keys, sets.shingles[arrays.concat_ranges(sets.offsets[sparse], sizes[sparse])]
    )
    offsets = arrays.lengths_to_offsets(np.append(n_keys, sizes[sparse]))
    return SketchBlocks(rows, get_slack(sizes[rows]), arrays.mix64(keys), offsets)


def spanning_edges(
    sets: Sets, components: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges between components that connect all similar sets, at most one per component.

    Each set is compared only with sets not yet connected to it: first by the Hamming distance of
    their folded sketches, then exactly. A group of near duplicates therefore takes linear time.
    """
    sizes = sets.sizes
    sketches = _folded_sketches(sets)

    def is_similar(row: int, candidate: int) -> bool:
        merged = np.sort(np.concatenate((sets.members(row), sets.members(candidate))))
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * n_shared >= percent * (len(merged) - n_shared)

    unvisited = components.argsort()
    while len(unvisited):
        root = components[unvisited[0]]
        is_reached = components[unvisited] == root
        frontier = list(unvisited[is_reached])
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            row = frontier.pop()
            distances = np.bitwise_count(sketches[unvisited] ^ sketches[row]).sum(
                1, dtype=np.int64
            )
            is_candidate = distances * (100 + percent) <= (
                sizes[unvisited] + sizes[row]
            ) * (100 - percent)
            connected = set()
            for candidate in unvisited[is_candidate]:
                if components[candidate] not in connected and is_similar(
                    row, candidate
                ):
                    connected.add(components[candidate])
                    yield components[candidate], root
            if connected:
                is_reached = np.isin(components[unvisited], list(connected))
                frontier.extend(unvisited[is_reached])
                unvisited = unvisited[~is_reached]


def _folded_sketches(sets: Sets) -> np.ndarray:
    n_words = 1 + FOLDED_BITS_PER_SHINGLE * int(sets.sizes.mean()) // 64
    word_idx = (sets.shingles >> np.uint64(6)) % np.uint64(n_words)
    sketches = np.zeros(len(sets.sizes) * n_words, np.uint64)
    flat_idx = arrays.segment_ids(sets.offsets) * n_words + word_idx.view(np.int64)
    np.bitwise_xor.at(
        sketches, flat_idx, np.uint64(1) << (sets.shingles & np.uint64(63))
    )
    return sketches.reshape(-1, n_words)
