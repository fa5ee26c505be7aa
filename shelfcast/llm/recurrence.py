"""Find the fingerprints that occur more than once in a corpus.

The three deduplication operators start by computing a fingerprint every few words, and most of
these are unique. Shuffling them as rows would cost several times as much as shuffling the text.
Instead, each task packs its records into one binary value per hash bucket, and each bucket is
sorted independently.

A key that is frequent within a task is already known to be duplicated. To avoid skew from hot keys,
its records are distributed evenly across buckets and only the key is sent to its hash bucket.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import DOC_KEY, shuffle_partitions

# Keys with more records than this are treated as frequent.
MAX_RARE_COUNT = 8

TEXT_BYTES_PER_BUCKET = 16 * 1024**2
BUCKETS_PER_PARTITION = 2
PACK_BYTES = 16 * 1024**2


def find_duplicate_records(
    texts: DataFrame,
    record_type: np.dtype,
    fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray],
    output_fn: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
    text_bytes: int | None = None,
) -> DataFrame:
    """Return rows for the records whose key occurs more than once across all texts.

    ``fingerprint_fn`` converts rows of ``keyed_texts`` to records with a 64-bit ``key`` field.
    ``output_fn`` builds rows of ``schema`` from two arrays of duplicate records: complete groups of
    rare keys (at most ``MAX_RARE_COUNT`` records each), sorted by key, and a subset of the records
    with frequent keys. Pass the total ``text_bytes``, if known, to avoid an extra scan.
    """
    if text_bytes is None:
        text_bytes = total_bytes(texts, "text")
    n_buckets = max(
        BUCKETS_PER_PARTITION * shuffle_partitions(texts),
        text_bytes // TEXT_BYTES_PER_BUCKET,
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in arrays.split_batches(batches):
            buffer.append(fingerprint_fn(batch))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= PACK_BYTES:
                yield _pack_by_bucket(concat_records(*buffer), n_buckets)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield _pack_by_bucket(concat_records(*buffer), n_buckets)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        def unpack_column(name: str, dtype: np.dtype) -> np.ndarray:
            return arrays.get_byte_buffers(bucket[name])[0].view(dtype)

        records = unpack_column("records", record_type)
        order = arrays.argsort_hashes(records["key"])
        keys = records["key"][order]
        runs = arrays.run_offsets(keys)
        counts = np.diff(runs)
        is_known_frequent = arrays.is_in(
            keys[runs[:-1]], unpack_column("frequent_keys", np.uint64)
        )
        is_frequent = is_known_frequent | (counts > MAX_RARE_COUNT)
        rare, frequent = (
            records.take(order[arrays.concat_ranges(runs[run_idx], counts[run_idx])])
            for run_idx in map(
                np.flatnonzero, ((counts > 1) & ~is_frequent, is_frequent)
            )
        )
        return output_fn(
            rare,
            concat_records(frequent, unpack_column("frequent_records", record_type)),
        )

    packed_schema = (
        "bucket long, records binary, frequent_keys binary, frequent_records binary"
    )
    # A record's bucket depends on the records packed with it, so sort for deterministic retries.
    packed = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
        pack_partition, packed_schema
    )
    return packed.groupBy("bucket").applyInArrow(find_bucket_duplicates, schema)


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.zeroifnull(F.sum(F.octet_length(column)))).first()[0]


def make_records(record_type: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build records from columns. Buckets are key ranges, so keys should be evenly distributed."""
    records = np.empty(len(fields["key"]), record_type)
    for name, values in fields.items():
        records[name] = values
    return records


def concat_records(*parts: np.ndarray) -> np.ndarray:
    """Concatenate record arrays of one dtype, copying raw bytes rather than individual fields."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _pack_by_bucket(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    def get_bucket_ids(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
            np.int64
        )

    order = arrays.argsort_hashes(records["key"])
    all_keys = records["key"][order]
    all_buckets = get_bucket_ids(all_keys)
    buckets = all_buckets[arrays.run_offsets(all_buckets)[:-1]]
    bounds = np.append(buckets, n_buckets)

    keys = np.unique(
        all_keys[MAX_RARE_COUNT:][
            all_keys[MAX_RARE_COUNT:] == all_keys[:-MAX_RARE_COUNT]
        ]
    )
    starts = all_keys.searchsorted(keys)
    is_frequent = np.zeros(len(records), bool)
    is_frequent[
        arrays.concat_ranges(starts, all_keys.searchsorted(keys, "right") - starts)
    ] = True
    rare = records.take(order[~is_frequent])
    frequent = records.take(order[is_frequent])
    frequent_offsets = np.arange(len(buckets) + 1) * len(frequent) // len(buckets)
    return pa.record_batch(
        {
            "bucket": buckets,
            "records": arrays.to_binaries(
                rare, all_buckets[~is_frequent].searchsorted(bounds)
            ),
            "frequent_keys": arrays.to_binaries(
                keys, get_bucket_ids(keys).searchsorted(bounds)
            ),
            "frequent_records": arrays.to_binaries(frequent, frequent_offsets),
        }
    )
