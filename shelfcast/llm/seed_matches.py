"""Find word spans that documents share with earlier documents, using every k-gram as a seed.

Each occurrence of a rare seed is matched with all its occurrences in all earlier documents.

Pairing all documents that contain a frequent seed would be quadratic, so the seed is also extended
in two ways: to a pair with a later frequent seed, and to a full passage-length window. Each is
matched against the first document that contains it and a recent one. An exact duplicate passage
therefore always matches a document that contains all of it: through a rare seed if it has one,
otherwise through its window.

To detect edited passages, a frequent seed is also matched against the first and a recent document
where it occurs in a passage-length cluster of frequent seeds. This excludes documents that contain
only a fragment.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    release_checkpoints,
    checkpoint_and_cleanup,
)
from shelfcast.llm.recurrence import (
    concat_records,
    make_records,
    find_duplicate_records,
    total_bytes,
)
from shelfcast.operators.ordering import first_per_group

SOURCE_KEY = ["source_doc", "source_variant"]
PAIR_KEY = [*DOC_KEY, *SOURCE_KEY]
PAIR_SCHEMA = ", ".join(f"{name} long" for name in PAIR_KEY)
MATCH_SCHEMA = f"{PAIR_SCHEMA}, at int, source_at int, length int"

SEED_DTYPE = np.dtype([("key", "u8"), ("doc", "i8"), ("variant", "i8"), ("at", "i4")])
HIT_DTYPE = np.dtype(
    [*[(name, "i8") for name in PAIR_KEY], ("source_at", "i4"), ("at", "i4")]
)
WORD_HASH_DTYPE = np.dtype(np.uint32)

# The ``source_at`` value of a frequent seed whose sources are not yet resolved.
FREQUENT_SENTINEL = -1
# The ``at`` value of a record that looks up a seed's first occurrence but is not a candidate.
NO_POSITION = -1
# Seed records are larger than their text, so they are shuffled in this many sequential splits.
SEED_SPLITS = 4
# Input words per bucket when shuffling packed hits and first occurrences.
BUCKET_WORDS = 1_000_000
# Approximate words per shard (``lane`` column). A document's predecessors come from its own shard.
SHARD_WORDS = 500_000


def find_seed_matches(
    texts: DataFrame, seed_words: int, min_words: int, min_seeds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the matches and the distinct documents with their word ``hashes``, both checkpointed.

    A match is a ``MATCH_SCHEMA`` row: a span of ``length`` words shared with an earlier document.
    ``min_seeds`` is the fewest seeds that a passage of ``min_words`` can share with its source.
    """
    hashed = checkpoint_and_cleanup(
        texts.mapInArrow(_hash_words, "doc long, variant long, text binary")
    )
    hash_bytes = total_bytes(hashed, "text")
    n_buckets = 1 + hash_bytes // WORD_HASH_DTYPE.itemsize // BUCKET_WORDS

    def find_split_hits(share: int) -> DataFrame:
        seeds_fn = partial(_extract_seeds, seed_words=seed_words, share=share)
        hits_fn = partial(_pack_hits, n_buckets=n_buckets)
        return checkpoint_and_cleanup(
            find_duplicate_records(
                hashed,
                SEED_DTYPE,
                seeds_fn,
                hits_fn,
                "bucket long, hits binary",
                hash_bytes,
            )
        )

    def merge_bucket_hits(bucket: pa.Table) -> pa.Table:
        matches = _merge_adjacent_hits(
            arrays.get_byte_buffers(bucket["hits"])[0].view(HIT_DTYPE), seed_words
        )
        for key in (SOURCE_KEY, DOC_KEY):
            matches = matches.take(arrays.argsort_hashes(_hash_columns(matches, key)))
        return matches.filter(
            _max_nearby_seeds(matches, seed_words, 2 * min_words) >= min_seeds
        )

    split_hits = [*map(find_split_hits, range(SEED_SPLITS))]
    hits = reduce(DataFrame.unionAll, split_hits)
    merged = checkpoint_and_cleanup(
        hits.groupBy("bucket").applyInArrow(merge_bucket_hits, MATCH_SCHEMA)
    )
    release_checkpoints(*split_hits)

    is_frequent = F.col("source_at") == FREQUENT_SENTINEL
    spans = F.flatten(F.collect_list(F.array("at", "length"))).alias("stretches")
    docs = first_per_group(hashed.toDF(*DOC_KEY, "hashes"), DOC_KEY, DOC_KEY)
    docs = checkpoint_and_cleanup(
        docs.join(
            merged.filter(is_frequent).groupBy(*DOC_KEY).agg(spans), DOC_KEY, "left"
        )
    )
    release_checkpoints(hashed)
    frequent = _frequent_matches(
        docs.filter(F.isnotnull("stretches")), seed_words, min_words
    )
    matches = checkpoint_and_cleanup(merged.filter(~is_frequent).unionAll(frequent))
    release_checkpoints(merged, frequent)
    return matches, docs


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``text`` with its packed word hashes."""
    for batch in arrays.split_batches(batches):
        words, offsets = arrays.word_hashes(batch["text"])
        hashes = arrays.to_binaries(words.astype(WORD_HASH_DTYPE), offsets)
        yield batch.select(DOC_KEY).append_column("text", hashes)


def _extract_seeds(rows: pa.RecordBatch, seed_words: int, share: int) -> np.ndarray:
    data, offsets = arrays.get_byte_buffers(rows["text"])
    offsets = offsets // WORD_HASH_DTYPE.itemsize
    grams = arrays.window_hashes(
        data.view(WORD_HASH_DTYPE) * arrays.GOLDEN_GAMMA, seed_words
    )
    positions = (_bucket_ids(grams, SEED_SPLITS) == share).nonzero()[0]
    row_ids = arrays.segment_ids(positions.searchsorted(offsets))
    in_bounds = positions + seed_words <= offsets[row_ids + 1]
    positions, row_ids = positions[in_bounds], row_ids[in_bounds]
    doc_keys = {name: rows[name].to_numpy()[row_ids] for name in DOC_KEY}
    return make_records(
        SEED_DTYPE,
        key=arrays.mix64(grams[positions]),
        at=positions - offsets[row_ids],
        **doc_keys,
    )


def _hash_columns(rows: np.ndarray | pa.Table, columns: list[str]) -> np.ndarray:
    """Combine the given 64-bit columns into one evenly distributed hash per row."""
    hashes = arrays.GOLDEN_GAMMA
    for name in columns:
        hashes = arrays.mix64(hashes + np.asarray(rows[name]).view(np.uint64))
    return hashes


def _bucket_ids(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _pack_by_bucket(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int, output_col: str
) -> pa.Table:
    """Pack records into one binary value per hash ``bucket``."""
    order = arrays.argsort_hashes(hashes)
    buckets = _bucket_ids(hashes[order], n_buckets)
    offsets = arrays.run_offsets(buckets)
    packed = arrays.to_binaries(records.take(order), offsets)
    return pa.table({"bucket": buckets[offsets[:-1]], output_col: packed})


def _build_hits(
    seeds: np.ndarray, sources: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pair each seed with its range of ``sources``, keeping only those in earlier documents."""
    left = np.arange(len(seeds)).repeat(counts)
    right = arrays.concat_ranges(starts, counts)
    doc = seeds["doc"][left]
    source_doc = sources["doc"][right]
    is_earlier = source_doc < doc
    tied = (source_doc == doc).nonzero()[0]
    is_earlier[tied] = sources["variant"][right[tied]] < seeds["variant"][left[tied]]
    left = seeds.take(left.compress(is_earlier))
    right = sources.take(right.compress(is_earlier))
    hits = np.empty(len(left), HIT_DTYPE)
    for name in SEED_DTYPE.names[1:]:
        hits[name], hits[f"source_{name}"] = left[name], right[name]
    return hits


def _pack_hits(rare: np.ndarray, frequent: np.ndarray, n_buckets: int) -> pa.Table:
    """Pack all rare-seed pairs and placeholder hits for frequent seeds, bucketed by document."""
    offsets = arrays.run_offsets(rare["key"])
    sizes = np.diff(offsets)
    placeholders = np.empty(len(frequent), HIT_DTYPE)
    for name, source_name in zip(DOC_KEY, SOURCE_KEY):
        placeholders[name] = placeholders[source_name] = frequent[name]
    placeholders["at"], placeholders["source_at"] = frequent["at"], FREQUENT_SENTINEL
    hits = concat_records(
        _build_hits(rare, rare, offsets[:-1].repeat(sizes), sizes.repeat(sizes)),
        placeholders,
    )
    return _pack_by_bucket(hits, _hash_columns(hits, DOC_KEY), n_buckets, "hits")


def _merge_adjacent_hits(hits: np.ndarray, width: int) -> pa.Table:
    """Merge consecutive ``width``-word hits on the same alignment diagonal into one match."""
    diagonals = np.where(
        hits["source_at"] == FREQUENT_SENTINEL, 0, hits["at"] - hits["source_at"]
    )
    # Give each diagonal a pseudorandom 64-bit offset so a single sort groups and orders its hits.
    base_offsets = arrays.mix64(
        _hash_columns(hits, PAIR_KEY) + diagonals.astype(np.uint64)
    )
    order = np.argsort(base_offsets + hits["at"].astype(np.uint64))
    hits = hits.take(order)
    gap_counts = np.cumsum(np.diff(hits["at"], prepend=0) > 1)
    runs = arrays.run_offsets(
        *[hits[name] for name in PAIR_KEY], diagonals[order], gap_counts
    )
    first_hits = hits.take(runs[:-1])
    columns = {
        name: np.ascontiguousarray(first_hits[name])
        for name in (*PAIR_KEY, "at", "source_at")
    }
    return pa.table(
        columns | {"length": hits["at"][runs[1:] - 1] - first_hits["at"] + width}
    )


def _max_nearby_seeds(matches: pa.Table, seed_words: int, radius: int) -> np.ndarray:
    """Return an upper bound on the number of seeds a document pair shares near each match.

    The bound counts the pair's rare seeds and any frequent seeds in the document.
    """
    pair_keys = [matches[name].to_numpy() for name in PAIR_KEY]
    positions = matches["at"].to_numpy()
    n_seeds = matches["length"].to_numpy() - seed_words + 1
    is_frequent = matches["source_at"].to_numpy() == FREQUENT_SENTINEL

    def sum_nearby(keys: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        def sum_before(points: np.ndarray, limits: np.ndarray) -> np.ndarray:
            order = np.argsort(points)
            return arrays.lengths_to_offsets(counts[order])[
                points[order].searchsorted(limits)
            ]

        starts = (arrays.segment_ids(arrays.run_offsets(*keys)) << 32) + positions
        return sum_before(starts, starts + n_seeds + radius) - sum_before(
            starts + n_seeds, starts - radius
        )

    return sum_nearby(pair_keys, n_seeds * ~is_frequent) + sum_nearby(
        pair_keys[: len(DOC_KEY)], n_seeds * is_frequent
    )


def _frequent_matches(docs: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """Find matches for the spans of frequent seeds in the ``stretches`` column."""
    n_words = total_bytes(docs, "hashes") // WORD_HASH_DTYPE.itemsize
    n_buckets = 1 + n_words // BUCKET_WORDS
    shard_id = F.pmod(F.xxhash64(*DOC_KEY), 1 + n_words // SHARD_WORDS)
    shards = docs.withColumn("lane", shard_id).groupBy("lane")

    def find_first_occurrences(rows: pa.Table) -> pa.Table:
        first_seeds = _FrequentSeedShard(rows, seed_words, min_words).first_holders()
        packed = _pack_by_bucket(first_seeds, first_seeds["key"], n_buckets, "holders")
        return packed.append_column("of_lane", pa.repeat(rows["lane"][0], len(packed)))

    def match_shard(rows: pa.Table, resolved: pa.Table) -> pa.Table:
        first_seeds = arrays.get_byte_buffers(resolved["holders"])[0].view(SEED_DTYPE)
        return _FrequentSeedShard(rows, seed_words, min_words).matches(first_seeds)

    candidates = shards.applyInArrow(
        find_first_occurrences, "bucket long, holders binary, of_lane long"
    )
    resolved = candidates.groupBy("bucket").applyInArrow(
        _resolve_first_occurrences, "of_lane long, holders binary"
    )
    resolved = checkpoint_and_cleanup(resolved)
    matches = checkpoint_and_cleanup(
        shards.cogroup(resolved.groupBy("of_lane")).applyInArrow(
            match_shard, MATCH_SCHEMA
        )
    )
    release_checkpoints(resolved)
    return matches


def _resolve_first_occurrences(offers: pa.Table) -> pa.Table:
    """Resolve each shard's local first occurrences of seeds to the global first occurrences."""
    data, offsets = arrays.get_byte_buffers(offers["holders"])
    order = arrays.argsort_hashes(data.view(SEED_DTYPE)["key"])
    seeds = data.view(SEED_DTYPE).take(order)
    row_ids = arrays.segment_ids(offsets // SEED_DTYPE.itemsize)[order]
    group_offsets = arrays.run_offsets(seeds["key"])
    group_ids = arrays.segment_ids(group_offsets)
    is_first = seeds["at"] != NO_POSITION
    for name in DOC_KEY:
        group_min = np.minimum.reduceat(
            np.where(is_first, seeds[name], NULL_ID_SENTINEL), group_offsets[:-1]
        )
        is_first &= seeds[name] == group_min[group_ids]
    bounds = arrays.lengths_to_offsets(is_first)[group_offsets]

    lookups = arrays.run_offsets(group_ids, row_ids)[:-1]
    lookups = np.sort((row_ids[lookups] << 32) + group_ids[lookups])
    row_ids = lookups >> 32
    group_ids = lookups & (2**32 - 1)
    counts = np.diff(bounds)[group_ids]
    resolved = seeds.compress(is_first).take(
        arrays.concat_ranges(bounds[group_ids], counts)
    )
    row_offsets = arrays.lengths_to_offsets(counts)[
        row_ids.searchsorted(np.arange(len(offers) + 1))
    ]
    return pa.table(
        {
            "of_lane": offers["of_lane"],
            "holders": arrays.to_binaries(resolved, row_offsets),
        }
    )


class _FrequentSeedShard:
    """Index of one shard's frequent seeds as single seeds, seed pairs and full windows."""

    def __init__(self, rows: pa.Table, seed_words: int, min_words: int) -> None:
        self.rows = rows.sort_by([(name, "ascending") for name in DOC_KEY])
        self.seed_words = seed_words
        self.min_words = min_words
        data, offsets = arrays.get_byte_buffers(self.rows["hashes"])
        self.offsets = offsets // WORD_HASH_DTYPE.itemsize
        self.row = arrays.segment_ids(self.offsets)
        # Pad each text with unique sentinels so no window matches across a document boundary.
        self.padded_at = np.arange(len(self.row)) + (self.row + 1) * min_words
        words = (
            np.arange(len(self.row) + (len(rows) + 1) * min_words, dtype=np.uint64)
            << 32
        )
        words[self.padded_at] = data.view(WORD_HASH_DTYPE)
        self.grams = arrays.window_hashes(arrays.mix64(words), seed_words)
        words[: len(self.grams)] = self.grams
        self.windows = arrays.window_hashes(words, min_words, covered=seed_words)

        spans = self.rows["stretches"].combine_chunks()
        starts, lengths = spans.flatten().to_numpy().reshape(-1, 2).T
        starts = starts + self.offsets[:-1].repeat(
            spans.value_lengths().to_numpy() // 2
        )
        self.at = np.sort(arrays.concat_ranges(starts, lengths - seed_words + 1))

    def first_holders(self) -> np.ndarray:
        """Return each seed's occurrences in its first source document in this shard.

        A seed with no source gets a placeholder record at ``NO_POSITION``.
        """
        results = []
        for _, _, seeds, is_source in self._kinds():
            group_offsets = arrays.run_offsets(seeds["key"])
            sources = seeds.compress(is_source)
            bounds = arrays.lengths_to_offsets(is_source)[group_offsets]
            has_source = np.diff(bounds) > 0
            starts = bounds[:-1].compress(has_source)
            doc_offsets = _seed_document_offsets(sources)
            ends = doc_offsets[1:].repeat(np.diff(doc_offsets))[starts]
            missing = seeds.take(group_offsets[:-1].compress(~has_source))
            missing["doc"], missing["variant"], missing["at"] = (
                NULL_ID_SENTINEL,
                NULL_ID_SENTINEL,
                NO_POSITION,
            )
            results += [
                sources.take(arrays.concat_ranges(starts, ends - starts)),
                missing,
            ]
        return concat_records(*results)

    def matches(self, first_seeds: np.ndarray) -> pa.Table:
        """Match each seed against its global first occurrence and its predecessor in this shard."""
        first_seeds = first_seeds.take(arrays.argsort_hashes(first_seeds["key"]))
        keys = np.ascontiguousarray(first_seeds["key"])

        seed_hits, window_matches = [], []
        for width, pair_offset, seeds, is_source in self._kinds():
            sources = seeds.compress(is_source)
            doc_offsets = _seed_document_offsets(seeds)
            prev_ends = arrays.lengths_to_offsets(is_source)[doc_offsets[:-1]].repeat(
                np.diff(doc_offsets)
            )
            if width < self.min_words:
                is_run_start = ~self._continues_run(seeds)
                seeds = seeds.compress(is_run_start)
                prev_ends = prev_ends[is_run_start]
            starts = keys.searchsorted(seeds["key"])
            hits = _build_hits(
                seeds,
                first_seeds,
                starts,
                keys.searchsorted(seeds["key"], "right") - starts,
            )
            if width == self.min_words:
                window_matches.append(
                    _select_covering_matches(_merge_adjacent_hits(hits, width))
                )
                continue
            if len(sources):
                doc_offsets = _seed_document_offsets(sources)
                prev_starts = doc_offsets[
                    np.maximum(doc_offsets.searchsorted(prev_ends) - 1, 0)
                ]
                counts = np.where(
                    sources["key"][prev_starts] == seeds["key"],
                    prev_ends - prev_starts,
                    0,
                )
                hits = concat_records(
                    hits, _build_hits(seeds, sources, prev_starts, counts)
                )
            seed_hits.append(hits)
            if pair_offset:
                seed_hits.append(seed_hits[-1].copy())
                seed_hits[-1]["at"] += pair_offset
                seed_hits[-1]["source_at"] += pair_offset
        return pa.concat_tables(
            [
                _merge_adjacent_hits(concat_records(*seed_hits), self.seed_words),
                *window_matches,
            ]
        )

    def _kinds(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(width, pair_offset, seeds, is_source)`` for each seed type."""
        positions = self.at
        padded = self.padded_at[self.at]
        max_offset = self.min_words - self.seed_words
        seeds, is_source = self._sorted(self.grams[padded], positions)
        yield self.seed_words, 0, seeds, is_source

        clusters = arrays.run_offsets(
            np.cumsum(np.diff(padded, prepend=0) > max_offset // 2)
        )
        is_long = padded[clusters[1:] - 1] - padded[clusters[:-1]] >= max_offset
        in_long_cluster = is_long.repeat(np.diff(clusters))[
            arrays.argsort_hashes(self.grams[padded])
        ]
        seeds = seeds.copy()
        seeds["key"] += arrays.GOLDEN_GAMMA
        yield self.seed_words, 0, seeds, is_source & in_long_cluster

        is_paired = arrays.is_in(padded + max_offset, padded)
        keys = (
            arrays.mix64(self.grams[padded[is_paired]])
            + self.grams[padded[is_paired] + max_offset]
        )
        yield self.seed_words, max_offset, *self._sorted(keys, positions[is_paired])
        window_idx = (
            padded[max_offset:] - padded[:-max_offset] == max_offset
        ).nonzero()[0]
        yield self.min_words, 0, *self._sorted(
            self.windows[padded[window_idx]], positions[window_idx]
        )

    def _sorted(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return seeds sorted by key and position, with a mask of those needed as sources.

        When a text repeats itself, in a periodic run or for the length of a passage, only the
        first occurrence is used as a source.
        """
        order = arrays.argsort_hashes(keys)
        positions, row_ids = positions[order], self.row[positions[order]]
        doc_keys = {name: self.rows[name].to_numpy()[row_ids] for name in DOC_KEY}
        seeds = make_records(
            SEED_DTYPE,
            key=keys[order],
            at=positions - self.offsets[row_ids],
            **doc_keys,
        )
        is_source = ~self._continues_run(seeds)
        group_offsets = arrays.run_offsets(seeds["key"], row_ids)
        group_ids = arrays.segment_ids(group_offsets)
        dup_idx = (np.diff(group_offsets)[group_ids] > 1).nonzero()[0]
        salt = arrays.mix64(group_ids[dup_idx].view(np.uint64))
        for lookback in (0, self.min_words - self.seed_words):
            context_hashes = (
                self.windows[self.padded_at[positions[dup_idx]] - lookback] + salt
            )
            is_source[
                np.delete(dup_idx, np.unique(context_hashes, return_index=True)[1])
            ] = False
        return seeds, is_source

    def _continues_run(self, seeds: np.ndarray) -> np.ndarray:
        """Return whether each sorted seed is adjacent to or overlaps its previous occurrence."""
        is_continuation = np.diff(seeds["at"], prepend=0) <= self.seed_words
        is_continuation[_seed_document_offsets(seeds)[:-1]] = False
        return is_continuation


def _seed_document_offsets(seeds: np.ndarray) -> np.ndarray:
    return arrays.run_offsets(*[seeds[name] for name in ("key", *DOC_KEY)])


def _select_covering_matches(matches: pa.Table) -> pa.Table:
    """Greedily select a covering subset of overlapping exact matches, e.g. from periodic text."""
    sort_keys = [
        (name, "ascending") for name in (*DOC_KEY, "at", *SOURCE_KEY, "source_at")
    ]
    matches = matches.sort_by(
        [*sort_keys[:3], ("length", "descending"), *sort_keys[3:]]
    )
    doc_idx = arrays.segment_ids(
        arrays.run_offsets(*[matches[name].to_numpy() for name in DOC_KEY])
    )
    starts = (doc_idx << 32) + matches["at"].to_numpy()
    max_ends = np.maximum.accumulate(starts + matches["length"].to_numpy())
    selected, index, covered_end = [], 0, 0
    while index < len(starts):
        covered_end = max_ends[
            starts.searchsorted(max(covered_end, starts[index]), "right") - 1
        ]
        selected.append(max_ends.searchsorted(covered_end))
        index = max_ends.searchsorted(covered_end, "right")
    return matches.take(np.array(selected, np.int64))
