"""DataFrame helpers shared by the corpus operators.

An operator returns its input rows with result columns added. Input columns are passed through
under reserved names, which avoids collisions with working columns and still lets Spark prune
unused ones. A result column overwrites any input column of the same name.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.storage.scratch import materialize

PASSTHROUGH_PREFIX = "_own"
DOC_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_columns(rows: DataFrame, *drop_cols: str, **working_cols: Column) -> DataFrame:
    """Add ``working_cols``, give the input columns reserved names, and drop ``drop_cols``."""
    passthrough = [
        f"{PASSTHROUGH_PREFIX}{i}_{name.encode().hex()}"
        for i, name in enumerate(rows.columns)
    ]
    df = rows.select("*", *working_cols.values()).toDF(*passthrough, *working_cols)
    return df.drop(
        *[reserved for name in drop_cols for reserved in _find_packed_columns(df, name)]
    )


def passthrough_columns(df: DataFrame) -> list[str]:
    """Return the reserved names of a packed DataFrame's passthrough columns."""
    return [name for name in df.columns if name.startswith(PASSTHROUGH_PREFIX)]


def update_passthrough_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Overwrite the passthrough column originally called ``name``, if it exists."""
    return df.withColumns(dict.fromkeys(_find_packed_columns(df, name), value))


def unpack_columns(df: DataFrame, *keep_cols: str, **results: Column) -> DataFrame:
    """Restore the input columns, followed by the working columns in ``keep_cols`` and ``results``."""
    results = {name: F.col(name) for name in keep_cols} | results
    passthrough = [
        name
        for name in passthrough_columns(df)
        if _decode_column_name(name).lower() not in results
    ]
    return df.select(*passthrough, *results.values()).toDF(
        *map(_decode_column_name, passthrough), *results
    )


def _decode_column_name(reserved: str) -> str:
    return bytes.fromhex(reserved.rpartition("_")[2]).decode()


def _find_packed_columns(df: DataFrame, name: str) -> list[str]:
    return [
        col
        for col in passthrough_columns(df)
        if _decode_column_name(col).lower() == name.lower()
    ]


def map_packed(
    df: DataFrame,
    func: Callable[
        [Iterable[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list[pa.Array]]]
    ],
    result_ddl: str,
) -> DataFrame:
    """Replace the working columns with those in ``result_ddl``, in one pass over each partition.

    ``func`` yields the partition's rows in slices of any size, each paired with its result arrays.
    """
    passthrough = passthrough_columns(df)
    result_schema = StructType.fromDDL(result_ddl)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, results in func(batches):
            yield pa.record_batch(
                [*batch.select(passthrough).columns, *results],
                names=passthrough + result_schema.names,
            )

    return df.mapInArrow(
        map_partition, StructType([*df.select(passthrough).schema, *result_schema])
    )


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a non-null composite key to identify and order documents, even with null or duplicate ids.

    Null ids sort last. A text hash distinguishes and orders rows with the same id. The hash is
    included in every shuffle, so it is truncated to 32 bits unless the id is null.
    """
    doc_id = F.col(id_col).cast("long")
    text_hash = F.xxhash64(text_or_empty(text_col))
    return {
        "doc": F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)),
        "variant": F.when(doc_id.isNull(), text_hash).otherwise(
            F.pmod(text_hash, 2**32)
        ),
    }


def keyed_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project documents to the non-null columns ``doc``, ``variant`` and ``text``."""
    packed_df = pack_columns(
        docs_df, **document_key(id_col, text_col), text=text_or_empty(text_col)
    )
    return packed_df.select(*DOC_KEY, "text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing Spark to split skewed keys.

    Skew join optimization applies only when both sides are shuffled for the join, so the
    aggregate's keys are wrapped in a no-op expression that hides their partitioning from Spark.
    """
    rekeyed_df = agg_df.withColumns({key: F.greatest(key, key) for key in keys})
    return rows.join(rekeyed_df, list(keys), how)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    A multi-step operator then only needs enough disk space for its largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is captured when a DataFrame is created, not when it is executed.
        return materialize(rows.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def release_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete checkpoints made by ``checkpoint_and_cleanup``. The DataFrames must not be read again."""
    for df in checkpointed_dfs:
        cleaner = df.sparkSession.sparkContext._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().doCleanCheckpoint(
                df._jdf.queryExecution().analyzed().rdd().id()
            )
