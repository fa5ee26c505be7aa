"""Remove duplicate byte strings from a corpus with suffix arrays, keeping each first occurrence.

A suffix array of the whole corpus would not fit in memory, so the corpus is sharded such that
identical windows always land in the same shard:

1. A window's anchor is the minimum hash of its shorter substrings (a minimizer), so identical
   windows have the same anchor. Consecutive windows with the same anchor form a piece. A piece
   whose anchor occurs only once contains no duplicates and is filtered out.
2. Pieces are sharded by the position of their anchor's first occurrence, which co-locates a copied
   passage with its original in long spans. A frequent anchor gets a dedicated shard.
3. Each shard's suffix array makes identical windows adjacent, which identifies the first
   occurrence of each. All remaining windows in a candidate span are duplicates.

Identical spans are deduplicated before the shuffle, keeping the first. Shards that are still too
large are resharded by longer anchors, and finally by whole windows, so every shard fits in a task.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    DOC_KEY,
    bind_once,
    document_key,
    join_aggregate,
    keyed_texts,
    pack_columns,
    checkpoint_and_cleanup,
    shuffle_partitions,
    unpack_columns,
)
from shelfcast.llm.recurrence import make_records, find_duplicate_records
from shelfcast.llm.suffix_sort import MAX_BYTES, suffix_arrays
from shelfcast.operators.broadcasts import semi_join_keys

MAX_PIECE_WINDOWS = 1024
POSITION_BUCKET_BYTES = 1024

PIECE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("n_windows", "i4"),
    ]
)
WINDOW_SCHEMA = "doc long, variant long, start int, n_windows int"
SPAN_SCHEMA = "doc long, variant long, start int, shard long, content binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    max_shard_bytes: int = 64 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Texts are read as UTF-8, and substrings never cross document boundaries. Duplicates are detected
    on the original input, so overlapping occurrences count. ``max_shard_bytes`` affects only how
    the work is partitioned. Adds these columns:

    - ``n_bytes`` and ``n_removed``: total and removed byte counts;
    - ``spans``: the maximal removed byte ranges ``[start, end)``, in order;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as valid text, dropping partially removed characters.

    Null texts have zero bytes and stay null in ``kept_text``. Null ids sort last. Rows with the
    same id and text are treated as one document and get the same result; other ties on id are
    broken by text hash. Each task needs memory of about 40 times the size of its longest text.
    Existing columns with the names above are overwritten. Empty input returns an empty DataFrame.
    """
    if not 1 <= min_bytes <= max_shard_bytes <= MAX_BYTES:
        raise ValueError(
            f"min_bytes and max_shard_bytes must ascend from 1 to {MAX_BYTES}"
        )
    texts = keyed_texts(docs, id_col, text_col)
    candidates = checkpoint_and_cleanup(_find_candidate_spans(texts, min_bytes))
    shards = _split_oversized_shards(
        _with_content(candidates, texts, min_bytes), min_bytes, max_shard_bytes
    )
    # Batch similarly sized shards together, since they take a similar number of steps to sort.
    first_occurrences = (
        shards.repartition(shuffle_partitions(shards), "shard")
        .sortWithinPartitions("shard_bytes", "shard", *DOC_KEY, "start")
        .mapInArrow(partial(_scan_shards, width=min_bytes), WINDOW_SCHEMA)
    )
    spans = checkpoint_and_cleanup(
        _repeated_spans(candidates, first_occurrences, min_bytes)
    )
    packed = pack_columns(
        docs, **document_key(id_col, text_col), text=F.col(text_col).cast("string")
    )
    return _remove_spans(packed.join(spans, DOC_KEY, "left"))


def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the runs of windows that may contain duplicates, each with its shard id."""
    pieces = find_duplicate_records(
        texts,
        PIECE_DTYPE,
        partial(_fingerprint_pieces, width=width),
        _assign_shards,
        f"{WINDOW_SCHEMA}, shard long, frequent boolean",
    )
    sorted_pieces = pieces.repartition(*DOC_KEY).sortWithinPartitions(*DOC_KEY, "start")
    return sorted_pieces.mapInArrow(
        _merge_adjacent_pieces, f"{WINDOW_SCHEMA}, shard long"
    )


def _fingerprint_pieces(rows: pa.RecordBatch, width: int) -> np.ndarray:
    data, offsets = arrays.get_byte_buffers(rows["text"])
    row_indices, starts, n_windows, anchors = _split_into_pieces(
        data, offsets, width, max(1, (width - 4) // 3)
    )
    return make_records(
        PIECE_DTYPE,
        key=anchors,
        doc=rows["doc"].to_numpy()[row_indices],
        variant=rows["variant"].to_numpy()[row_indices],
        start=starts - offsets[row_indices],
        n_windows=n_windows,
    )


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's row index, start offset in ``data``, window count and anchor hash."""
    if anchor_bytes >= 8:
        hashes = arrays.window_hashes(
            arrays.uint64_windows(data).copy(), anchor_bytes, covered=8
        )
    else:
        hashes = arrays.window_hashes(data.astype(np.uint64), anchor_bytes)
    anchors = arrays.window_minima(hashes, width - anchor_bytes + 1)

    same_piece = np.zeros(len(data) + 1, bool)
    same_piece[1 : len(anchors)] = anchors[1:] == anchors[:-1]
    same_piece[offsets] = False
    starts = (~same_piece[: len(anchors)]).nonzero()[0]
    row_indices = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[row_indices + 1] - width + 1
    )

    # If the minimum hash is unchanged after the anchor slides out of the window, the anchor occurs
    # again in the same piece. Emit that piece twice so it is detected as a duplicate.
    repeat_positions = (
        (hashes[: len(anchors)] == anchors) & same_piece[1 : len(anchors) + 1]
    ).nonzero()[0]
    emit_indices = np.append(
        np.arange(len(starts)),
        np.unique(starts.searchsorted(repeat_positions, "right") - 1),
    )

    max_windows = MAX_PIECE_WINDOWS if anchor_bytes < width else 1
    n_parts = -(-np.maximum(ends - starts, 0)[emit_indices] // max_windows)
    piece_indices = emit_indices.repeat(n_parts)
    starts = starts[piece_indices] + max_windows * arrays.concat_ranges(0, n_parts)
    keys = arrays.mix64(anchors[starts] + np.uint64(anchor_bytes))
    return (
        row_indices[piece_indices],
        starts,
        np.minimum(ends[piece_indices] - starts, max_windows),
        keys,
    )


def _assign_shards(rare: np.ndarray, frequent: np.ndarray) -> pa.Table:
    rare = rare.take(
        np.lexsort((rare["start"], rare["variant"], rare["doc"], rare["key"]))
    )
    anchor_offsets = arrays.run_offsets(rare["key"])
    first = rare.take(anchor_offsets[:-1])
    position_hash = arrays.mix64(first["doc"].astype(np.uint64)) + first[
        "variant"
    ].astype(np.uint64)
    position_hash = arrays.mix64(position_hash) + (
        first["start"] // POSITION_BUCKET_BYTES
    ).astype(np.uint64)
    shards = np.concatenate(
        (position_hash.repeat(np.diff(anchor_offsets)), frequent["key"])
    )

    pieces = np.concatenate((rare, frequent))
    position_keys = [pieces[name] for name in ("start", "variant", "doc")]
    order = np.lexsort(position_keys)
    distinct = order[
        arrays.run_offsets(*[column[order] for column in position_keys])[:-1]
    ]
    columns = {name: pieces[name][distinct] for name in PIECE_DTYPE.names[1:]}
    return pa.table(
        columns
        | {"shard": shards[distinct].view(np.int64), "frequent": distinct >= len(rare)}
    )


def _merge_adjacent_pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, *DOC_KEY):
        position_keys = [batch[name].to_numpy() for name in (*DOC_KEY, "start")]
        pieces = batch.take(arrays.run_offsets(*position_keys)[:-1])
        doc, variant, start, n_windows, shard, frequent = map(
            np.asarray, pieces.columns
        )
        window_offsets = arrays.lengths_to_offsets(n_windows)
        cumulative_gap = start - window_offsets[:-1]
        span_offsets = arrays.run_offsets(
            doc, variant, shard, cumulative_gap, np.cumsum(frequent)
        )
        merged = pieces.take(span_offsets[:-1]).drop_columns("frequent")
        lengths = pa.array(np.diff(window_offsets[span_offsets]), pa.int32())
        yield merged.set_column(3, "n_windows", lengths)


def _with_content(spans: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Join spans to their texts and add each span's bytes as ``content``."""

    def add_content(data: Column, span: Column) -> Column:
        content = F.substr(data, span["start"] + 1, span["n_windows"] + (width - 1))
        return span.withField("content", content)

    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("shard", "start", "n_windows")).alias("wanted")
    )
    spans_with_content = bind_once(
        F.col("text").cast("binary"),
        lambda data: F.transform("wanted", lambda span: add_content(data, span)),
    )
    return texts.join(spans_by_doc, DOC_KEY).select(
        *DOC_KEY, F.inline(spans_with_content)
    )


def _split_oversized_shards(spans: DataFrame, width: int, max_bytes: int) -> DataFrame:
    """Deduplicate spans, keeping the first, and reshard until ``shard_bytes`` is within the limit."""
    completed_shards = []
    anchor_lengths = [width - width // 6, width]
    while True:
        first = F.min(F.struct(*DOC_KEY, "start")).alias("first")
        deduped = spans.groupBy("shard", "content").agg(first)
        deduped = checkpoint_and_cleanup(deduped.select("first.*", "shard", "content"))
        sizes = deduped.groupBy("shard").agg(
            F.sum(F.length("content")).alias("shard_bytes")
        )
        sizes = checkpoint_and_cleanup(sizes)
        within_limit = F.col("shard_bytes") <= max_bytes
        if not anchor_lengths or not sizes.filter(~within_limit).count():
            return reduce(
                DataFrame.unionAll,
                completed_shards,
                join_aggregate(deduped, sizes, "shard"),
            )
        completed_shards.append(
            join_aggregate(deduped, sizes.filter(within_limit), "shard")
        )
        reshard = partial(
            _reshard_spans, width=width, anchor_bytes=anchor_lengths.pop(0)
        )
        oversized = semi_join_keys(deduped, sizes.filter(~within_limit).select("shard"))
        spans = oversized.withColumnRenamed("content", "text").mapInArrow(
            reshard, SPAN_SCHEMA
        )


def _reshard_spans(
    batches: Iterable[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each span into distinct pieces using longer anchors, which become the new shard ids."""
    for batch in arrays.split_batches(batches, 1 + MAX_BYTES // width):
        data, offsets = arrays.get_byte_buffers(batch["text"])
        row_indices, starts, n_windows, anchors = _split_into_pieces(
            data, offsets, width, anchor_bytes
        )
        lengths = n_windows + (width - 1)
        piece_bytes = data[arrays.concat_ranges(starts, lengths)]
        contents = arrays.to_binaries(piece_bytes, arrays.lengths_to_offsets(lengths))
        dedup_keys = (
            row_indices * len(row_indices)
            + contents.dictionary_encode().indices.to_numpy()
        )
        start = batch["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
        columns = {name: batch[name].take(row_indices) for name in DOC_KEY} | {
            "start": start.astype(np.int32),
            "shard": anchors.view(np.int64),
            "content": contents,
        }
        yield pa.record_batch(columns).take(np.unique(dedup_keys, return_index=True)[1])


def _scan_shards(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "shard"):
        shard_rows = arrays.run_offsets(batch["shard"].to_numpy())
        shard_offsets = arrays.get_byte_buffers(batch["content"])[1][shard_rows]
        for first, end in arrays.batch_ranges(shard_offsets, MAX_BYTES):
            yield _find_first_occurrences(
                batch.slice(shard_rows[first], shard_rows[end] - shard_rows[first]),
                width,
            )


def _find_first_occurrences(spans: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the first occurrence of each distinct window, merged into consecutive runs.

    ``spans`` must contain complete shards, each sorted in corpus order.
    """
    data, offsets = arrays.get_byte_buffers(spans["content"])
    suffixes = suffix_arrays(
        data, offsets[arrays.run_offsets(spans["shard"].to_numpy())]
    )
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    ] = True
    suffixes = suffixes[is_window_start[suffixes]]

    group_starts = np.append(
        True, ~_equal_windows(data, suffixes[:-1], suffixes[1:], width)
    ).nonzero()[0]
    first_positions = np.sort(np.minimum.reduceat(suffixes, group_starts))
    row_indices = offsets.searchsorted(first_positions, "right") - 1
    runs = arrays.run_offsets(
        row_indices, first_positions - np.arange(len(first_positions))
    )
    row_indices = row_indices[runs[:-1]]
    first_positions = first_positions[runs[:-1]]
    start = (
        spans["start"].to_numpy()[row_indices] + first_positions - offsets[row_indices]
    )
    result = (
        spans.select(DOC_KEY)
        .take(row_indices)
        .append_column("start", pa.array(start, pa.int32()))
    )
    return result.append_column("n_windows", pa.array(np.diff(runs), pa.int32()))


def _equal_windows(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
    is_equal = np.empty(len(left), bool)
    step = 1 + arrays.CHUNK_BYTES // width
    for i in range(0, len(left), step):
        is_equal[i : i + step] = (
            windows[left[i : i + step]] == windows[right[i : i + step]]
        )
    return is_equal


def _repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Return, per document, the byte ranges of candidate windows that are not first occurrences."""

    def to_boundary_events(runs: DataFrame, sign: int) -> DataFrame:
        end = F.col("start") + F.col("n_windows")
        events = F.stack(F.lit(2), "start", F.lit(sign), end, F.lit(-sign)).alias(
            "at", "step"
        )
        return runs.select(*DOC_KEY, events)

    # Sweep line: positions with a nonzero net step alternately start and end runs of duplicates.
    boundaries = (
        to_boundary_events(candidates, 1)
        .unionAll(to_boundary_events(first_occurrences, -1))
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("at")).alias("edges"))
    )

    def should_merge(prev_end: Column, next_start: Column) -> Column:
        return F.coalesce(next_start - prev_end < width, F.lit(False))

    starts = F.filter(
        "edges", lambda pos, i: (i % 2 == 0) & ~should_merge(F.get("edges", i - 1), pos)
    )
    ends = F.filter(
        "edges", lambda pos, i: (i % 2 == 1) & ~should_merge(pos, F.get("edges", i + 1))
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end + width - 1).alias("end")
        ),
    )
    return boundaries.select(*DOC_KEY, spans.alias("spans"))


def _remove_spans(docs: DataFrame) -> DataFrame:
    spans = F.col("spans")
    is_unchanged = F.col("spans").isNull()
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")

    def extract_kept_parts(source: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(source))
        return F.zip_with(
            starts, ends, lambda start, end: F.substr(source, start + 1, end - start)
        )

    def trim_partial_chars(part: Column) -> Column:
        return F.btrim(
            F.make_valid_utf8(part.cast("string")), F.lit("\N{REPLACEMENT CHARACTER}")
        )

    parts = bind_once(data, extract_kept_parts)
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unpack_columns(
        docs,
        n_bytes=F.length(data).cast("long"),
        n_removed=F.zeroifnull(n_removed).cast("long"),
        spans=F.coalesce(spans, F.array()),
        kept_bytes=F.when(is_unchanged, data).otherwise(
            F.unhex(F.concat_ws("", F.transform(parts, F.hex)))
        ),
        kept_text=F.when(is_unchanged, F.col("text")).otherwise(
            F.concat_ws("", F.transform(parts, trim_partial_chars))
        ),
    )
