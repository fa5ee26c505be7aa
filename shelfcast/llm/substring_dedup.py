"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Use every word k-gram as a seed.
2. Match duplicate seeds against those of earlier documents (see ``find_seed_matches``).
3. Chain the matches of each document pair with gap penalties, using a Fenwick tree.
4. Fetch and align both documents' words around each chain, including single-seed chains.

Until the final removal step, only seeds, word hashes and each chain's words are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.chaining import (
    Match,
    align,
    find_chains,
    extend_exact_match,
    find_similar_spans,
)
from shelfcast.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    document_key,
    keyed_texts,
    pack_columns,
    release_checkpoints,
    checkpoint_and_cleanup,
    unpack_columns,
)
from shelfcast.llm.seed_matches import (
    PAIR_KEY,
    PAIR_SCHEMA,
    SOURCE_KEY,
    WORD_HASH_DTYPE,
    find_seed_matches,
)

PASSAGE_COLUMNS = ["start", "end", "source_start", "source_end", "n_equal"]

# The chains' context words are larger than the text, so shuffle them in this many sequential splits.
CHAIN_SPLITS = 3


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for detecting duplicate passages. Lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    # Ten edits in 50 words leave four consecutive words unchanged, but not always five.
    seed_words: int = 4
    # Maximum gap to bridge between shared seeds, and how far to search beyond a chain's ends.
    max_gap: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.min_identity <= 1 or not 0 < self.seed_words < self.min_words:
            raise ValueError(
                "min_identity must be in (0, 1], and min_words longer than a seed"
            )

    def min_shared(self, width: int) -> int:
        """Return the minimum number of ``width``-word n-grams a passage shares with its source.

        Each edit breaks up to ``width`` n-grams.
        """
        n_edits = (1 - self.min_identity) * self.min_words
        return int(self.min_words - width + 1 - width * n_edits)


def remove_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate aligned passages, keeping the copy in the document with the smaller id.

    Word comparison ignores ASCII case. Adds these columns:

    - ``n_words`` and ``n_removed``: total and removed word counts;
    - ``passages``: each passage's word range ``[start, end)``, its range in the source, the number
      of matching words and ``source_id``. Passages nested in another are omitted;
    - ``kept_text``: the text with the passages removed.

    Null texts have zero words and stay null. Null ids sort last. Rows with the same id and text are
    treated as one document and get the same result; other ties on id are broken by text hash. Each
    task needs memory of about 20 times the size of its longest text. Existing columns with the
    names above are overwritten. Empty input returns an empty DataFrame.
    """
    texts = keyed_texts(docs, id_col, text_col)
    min_seeds = settings.min_shared(settings.seed_words)
    matches, word_hashes = find_seed_matches(
        texts, settings.seed_words, settings.min_words, min_seeds
    )
    chains = checkpoint_and_cleanup(
        matches.repartition(*DOC_KEY)
        .sortWithinPartitions(*PAIR_KEY, F.col("at") - F.col("source_at"), "at")
        .mapInArrow(
            partial(_chain_pairs, settings=settings),
            f"{PAIR_SCHEMA}, start int, end int, source_start int, source_end int, chain binary",
        )
    )
    release_checkpoints(matches)

    def align_split(split_id: int) -> DataFrame:
        in_split = F.pmod(F.xxhash64(*DOC_KEY), CHAIN_SPLITS) == split_id
        aligned = _with_word_hashes(
            chains.filter(in_split), word_hashes.filter(in_split), word_hashes
        ).mapInArrow(
            partial(_align_chains, settings=settings),
            ", ".join([PAIR_SCHEMA, *[f"{name} int" for name in PASSAGE_COLUMNS]]),
        )
        return checkpoint_and_cleanup(aligned)

    splits = [*map(align_split, range(CHAIN_SPLITS))]
    passages = checkpoint_and_cleanup(
        _drop_nested_passages(reduce(DataFrame.unionAll, splits))
    )
    release_checkpoints(chains, word_hashes, *splits)
    packed = pack_columns(
        docs, **document_key(id_col, text_col), text=F.col(text_col).cast("string")
    )
    packed = packed.join(passages, DOC_KEY, "left")
    packed = packed.withColumn("passages", F.coalesce("passages", F.array()))
    strip_udf = F.arrow_udf(
        _strip_passages, "n_words long, n_removed long, kept_text string"
    )
    packed = packed.withColumn("cut", strip_udf("text", "passages")).select(
        "*", "cut.*"
    )
    return unpack_columns(packed, "n_words", "n_removed", "passages", "kept_text")


def _chain_pairs(
    batches: Iterable[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each document pair's match chains, with the word ranges needed to align them."""
    for batch in arrays.rebatch_by_key(batches, *PAIR_KEY):
        pair_keys = [batch[name].to_numpy() for name in PAIR_KEY]
        pos = batch["at"].to_numpy()
        source_pos = batch["source_at"].to_numpy()
        # Merge adjacent or overlapping matches on the same diagonal.
        starts = (
            arrays.segment_ids(arrays.run_offsets(*pair_keys, pos - source_pos)) << 32
        ) + pos
        max_ends = np.maximum.accumulate(starts + batch["length"].to_numpy())
        runs = np.concatenate(([True], starts[1:] > max_ends[:-1], [True])).nonzero()[0]
        lengths = max_ends[runs[1:] - 1] - starts[runs[:-1]]
        matches = np.column_stack(
            (pos[runs[:-1]], source_pos[runs[:-1]], lengths)
        ).tolist()

        pair_offsets = arrays.run_offsets(*pair_keys)
        row_indices, chains = [], []
        for row, (first, end) in zip(
            pair_offsets.tolist(), pairwise(runs.searchsorted(pair_offsets).tolist())
        ):
            pair_matches = [*map(Match._make, matches[first:end])]
            for chain in (
                find_chains(pair_matches, settings.seed_words, settings.max_gap)
                if pair_matches[1:]
                else [pair_matches]
            ):
                row_indices.append(row)
                chains.append(chain)
        margin = max(settings.max_gap, settings.min_words)
        yield _chains_to_batch(batch.select(PAIR_KEY).take(row_indices), chains, margin)


def _chains_to_batch(
    pairs: pa.RecordBatch, chains: list[list[Match]], margin: int
) -> pa.RecordBatch:
    matches = np.array(
        [n for chain in chains for match in chain for n in match], np.int32
    )
    offsets = arrays.lengths_to_offsets([*map(len, chains)])
    first_matches, last_matches = (
        matches.reshape(-1, 3)[idx] for idx in (offsets[:-1], offsets[1:] - 1)
    )
    starts = np.maximum(first_matches[:, :2] - margin, 0)
    ends = last_matches[:, :2] + last_matches[:, 2:] + margin
    columns = {
        "start": starts[:, 0],
        "end": ends[:, 0],
        "source_start": starts[:, 1],
        "source_end": ends[:, 1],
        "chain": arrays.to_binaries(matches, 3 * offsets),
    }
    return pa.record_batch(dict(zip(PAIR_KEY, pairs.columns)) | columns)


def _with_word_hashes(
    chains: DataFrame, docs: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add the word hashes for each chain's document range and source range."""
    for word_hashes, join_key, prefix in (
        (docs, DOC_KEY, ""),
        (sources, SOURCE_KEY, "source_"),
    ):
        start, end = (
            F.col(prefix + name) * WORD_HASH_DTYPE.itemsize for name in ("start", "end")
        )
        chains = chains.join(
            word_hashes.select(*DOC_KEY, "hashes").toDF(*join_key, "hashes"), join_key
        )
        chains = chains.withColumn(
            f"{prefix}words", F.substr("hashes", start + 1, end - start)
        )
        chains = chains.drop("hashes")
    return chains


def _align_chains(
    batches: Iterable[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = arrays.batch_ranges(
            arrays.get_byte_buffers(batch["words"])[1], arrays.CHUNK_BYTES
        )
        n_shared = np.concatenate(
            [_count_shared_bigrams(batch[first:end]) for first, end in chunks]
        )
        batch = batch.filter(n_shared >= settings.min_shared(2))
        row_indices, matched_spans = [], []
        columns = batch.select(
            ["start", "source_start", "chain", "words", "source_words"]
        )
        chain_rows = zip(*columns.to_pydict().values())
        for row, (start, source_start, chain, *hash_buffers) in enumerate(chain_rows):
            chain = np.frombuffer(chain, np.int32).reshape(-1, 3) - (
                start,
                source_start,
                0,
            )
            chain = [*map(Match._make, chain.tolist())]
            words, source_words = (
                np.frombuffer(buffer, WORD_HASH_DTYPE) for buffer in hash_buffers
            )
            blocks = align(words, source_words, chain)
            spans = {
                *find_similar_spans(blocks, settings.min_identity, settings.min_words)
            }
            # Include exact matches even where the chain moves to another diagonal.
            spans |= {extend_exact_match(words, source_words, match) for match in chain}
            for span in spans:
                if span[1] - span[0] >= settings.min_words:
                    row_indices.append(row)
                    matched_spans.append(span)
        if matched_spans:
            pairs = batch.select(PAIR_KEY).take(row_indices)
            passages = np.array(matched_spans, np.int32).T
            passages[:2] += batch["start"].to_numpy()[row_indices]
            passages[2:4] += batch["source_start"].to_numpy()[row_indices]
            yield pa.record_batch(
                [*pairs.columns, *passages], names=PAIR_KEY + PASSAGE_COLUMNS
            )


def _count_shared_bigrams(chains: pa.RecordBatch) -> np.ndarray:
    """Return an upper bound on the number of word bigrams each chain shares with its source."""

    def hash_bigrams(col_name: str) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.get_byte_buffers(chains[col_name])
        hashes = arrays.window_hashes(data.view(WORD_HASH_DTYPE).astype(np.uint64), 2)
        row_indices = arrays.segment_ids(offsets // WORD_HASH_DTYPE.itemsize)[
            : len(hashes)
        ]
        return (
            np.sort((row_indices << 32) + (hashes >> np.uint64(32)).view(np.int64)),
            row_indices,
        )

    (bigrams, row_indices), (source_bigrams, _) = hash_bigrams("words"), hash_bigrams(
        "source_words"
    )
    is_shared = (
        source_bigrams.take(source_bigrams.searchsorted(bigrams), mode="clip")
        == bigrams
    )
    return np.bincount(row_indices.compress(is_shared), minlength=len(chains))


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Collect each document's passages into a sorted array, dropping any nested in another."""
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy(
            "start", F.desc("end"), *SOURCE_KEY, "source_start", "source_end", "n_equal"
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passage = F.struct(
        *PASSAGE_COLUMNS,
        F.nullif("source_doc", F.lit(NULL_ID_SENTINEL)).alias("source_id"),
    )
    return (
        passages.withColumn(
            "covered_to", F.zeroifnull(F.max("end").over(preceding_window))
        )
        .filter("end > covered_to")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(passage)).alias("passages"))
    )


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove passages and their trailing whitespace from each text.

    Returns the total word count, removed word count and remaining text for each row.
    """
    n_words, n_removed, kept_texts = [], [], []
    for batch in arrays.split_batches(
        [pa.record_batch({"text": texts.fill_null(""), "cuts": passages})]
    ):
        data, offsets = arrays.get_byte_buffers(batch["text"])
        word_starts = arrays.word_bounds(data, offsets)[0]
        word_offsets = word_starts.searchsorted(offsets)
        n_words.extend(np.diff(word_offsets).tolist())
        for row, (text, spans) in enumerate(zip(*batch.to_pydict().values())):
            keep_mask = np.ones(word_offsets[row + 1] - word_offsets[row] + 1, bool)
            for span in spans:
                keep_mask[1 + span["start"] : 1 + span["end"]] = False
            if spans:
                row_word_starts = word_starts[word_offsets[row] : word_offsets[row + 1]]
                lengths = np.diff(
                    row_word_starts, prepend=offsets[row], append=offsets[row + 1]
                )
                text_bytes = data[offsets[row] : offsets[row + 1]]
                text = text_bytes[keep_mask.repeat(lengths)].tobytes().decode()
            n_removed.append(len(keep_mask) - np.count_nonzero(keep_mask))
            kept_texts.append(text)
    text_array = pa.array(kept_texts, pa.string(), mask=np.asarray(texts.is_null()))
    counts = [pa.array(values, pa.int64()) for values in (n_words, n_removed)]
    return pa.StructArray.from_arrays(
        [*counts, text_array], ["n_words", "n_removed", "kept_text"]
    )
