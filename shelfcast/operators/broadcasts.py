"""Size-checked broadcast helpers. Above the limits, joins fall back to a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_CODES = 100_000
MAX_BROADCAST_BYTES = 64 * 1024**2

# Estimated size of a value in a join's hash table, excluding string contents.
BYTES_PER_VALUE = 32


def broadcast_codes(codes: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast product codes if their known upper bound, ``max_rows``, is within the limit."""
    return F.broadcast(codes) if max_rows <= MAX_BROADCAST_CODES else codes


def is_broadcastable(keys: DataFrame) -> bool:
    """Check if scalar-valued rows fit the broadcast limit. Scans them, so materialize first."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in keys.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(BYTES_PER_VALUE * len(keys.columns)))
    return keys.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its measured size is within the limit.

    Without the hint, Spark would only detect this after shuffling the other side of the join.
    """
    return F.broadcast(keys) if is_broadcastable(keys) else keys


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join rows against materialized keys, avoiding a shuffle if the key set is small."""
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi")


def prefilter_by_key_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter rows without a shuffle before an exact join against materialized keys.

    Only the key hashes are broadcast, so collisions may leave a few false positives. If even the
    hashes are too large to broadcast, the rows are returned unfiltered.
    """
    key_hash = F.xxhash64(*keys.columns)
    hashed_keys = keys.select(key_hash.alias("_wanted"))
    if not is_broadcastable(hashed_keys):
        return rows
    return rows.join(
        F.broadcast(hashed_keys), key_hash == F.col("_wanted"), "left_semi"
    )
