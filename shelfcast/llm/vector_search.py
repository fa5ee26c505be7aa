"""Exact top-k search by inner product, with vector-approximation files (Weber et al., VLDB 1998).

The vectors are dealt into blocks. Each block is stored as an approximation file, which has the
grid cell of every vector, beside the exact vectors. A query scans the cells for bounds on its
scores. It then reads exact vectors from the best bound downwards, and stops when the next bound is
below its kth best score. With the negated score as the distance, that is lower-bound order.

Queries are dealt into blocks too, and a task holds one block of each kind. Nothing is broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import checkpoint_and_cleanup, shuffle_partitions
from shelfcast.operators.ordering import top_per_group

# No score of two vectors within this squared length can overflow 64 bits.
MAX_SQUARED_LENGTH = 2.0**62
INT64_MIN = np.iinfo(np.int64).min

BOUNDS_PER_BATCH = 1024**2
VA_FILE_SCHEMA = """block int, ids array<long>, cells binary, low array<long>, width array<long>,
    vectors array<long>"""


def quantize_vectors(
    rows: DataFrame, id_col: str, vector_col: str, scale: float
) -> DataFrame:
    """``(id, vector)`` with each component x as ``floor(scale * x)``.

    Rows are left out if the id, the vector or a component is null, if a component is not finite,
    or if the vector is so long (over 2**31 after scaling) that its scores could overflow.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN counts as greater than any number.
    squared_length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    return (
        rows.select(F.col(id_col).cast("long").alias("id"), scaled.alias("scaled"))
        .filter(F.col("id").isNotNull() & (squared_length <= MAX_SQUARED_LENGTH))
        .select("id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    scale: float = 64,
    cell_bits: int = 5,
    block_components: int = 1_000_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest integer inner products.

    Both tables are read by ``integer_vectors``, which says what rows take no part. A query never
    finds its own id, ties go to the smaller id, and fewer than ``k`` candidates give fewer rows.
    Where lengths differ, missing components count as 0. Of rows that share an id, only the one with
    the least vector counts. Other columns are ignored; if either table is empty, so is the result.
    ``cell_bits`` per dimension and ``block_components`` affect only speed and memory.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive, and cell_bits from 1 to 8")

    def in_blocks(rows: DataFrame, components: int) -> tuple[DataFrame, int]:
        usable = quantize_vectors(rows, id_col, vector_col, scale)
        stored = checkpoint_and_cleanup(
            usable.groupBy("id").agg(F.min("vector").alias("vector"))
        )
        n_rows, n_dims = stored.agg(F.count("*"), F.max(F.size("vector"))).first()
        n_blocks = max(1, math.ceil(n_rows * (n_dims or 1) / components))
        return stored.withColumn("block", F.pmod(F.hash("id"), n_blocks)), n_blocks

    vectors, n_files = in_blocks(vectors, block_components)
    queries, n_batches = in_blocks(queries, max(1, block_components // 16))
    write = partial(_build_va_file, cell_bits=cell_bits, k=k)
    files = vectors.groupBy("block").applyInArrow(
        lambda block: write(block), VA_FILE_SCHEMA
    )
    batches = queries.groupBy(F.col("block").alias("batch")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")
    )

    def copied(blocks: DataFrame, name: str, n_copies: int) -> DataFrame:
        copies = blocks.withColumn(name, _explode_range(n_copies))
        return copies.repartition(shuffle_partitions(blocks), "block", "batch")

    tiles = copied(files, "batch", n_batches).join(
        copied(batches, "block", n_files).hint("merge"), ["block", "batch"]
    )
    found = tiles.mapInArrow(
        partial(_search_tiles, k=k), "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _to_padded_matrix(vectors: pa.ListArray, n_dims: int = 1) -> np.ndarray:
    """Vectors as rows, padded with zeros to at least ``n_dims``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(n_dims, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_va_file(block: pa.Table, cell_bits: int, k: int) -> pa.Table:
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    vectors = _to_padded_matrix(block["vector"].combine_chunks())

    # Of equal vectors only the k + 1 first can be found; the extra one replaces a query's own row.
    kinds = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = kinds.argsort(stable=True)
    findable = np.sort(order[arrays.concat_ranges(0, np.bincount(kinds)) <= k])
    ids, vectors = ids[findable], vectors[findable]

    low = vectors.min(0)
    width = ((vectors.max(0) - low) >> cell_bits) + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    return pa.table(
        {
            "block": block["block"][:1],
            "ids": [ids],
            "cells": [cells.tobytes()],
            "low": [low],
            "width": [width],
            "vectors": [vectors.ravel()],
        }
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        ids, low, width, vectors = (
            tile[name].values.to_numpy() for name in ("ids", "low", "width", "vectors")
        )
        vectors = vectors.reshape(len(ids), -1)
        cells = np.frombuffer(tile["cells"].as_buffer(), np.uint8).reshape(
            vectors.shape
        )
        corners = (low + cells * width).astype(np.float64)
        step = 1 + BOUNDS_PER_BATCH // len(ids)
        for at in range(0, len(tile["queries"]), step):
            some = tile["queries"].values[at : at + step]
            queries = _to_padded_matrix(some.field("vector"), len(low))[:, : len(low)]
            bounds = upper_bounds(queries, corners, width)
            bounds[some.field("id").to_numpy()[:, None] == ids] = INT64_MIN
            query, found, scores = search_with_pruning(queries, bounds, vectors, k)
            yield pa.record_batch(
                {
                    "query_id": some.field("id").take(query),
                    "vec_id": ids[found],
                    "score": scores,
                }
            )


def upper_bounds(
    queries: np.ndarray, corners: np.ndarray, width: np.ndarray
) -> np.ndarray:
    """For each query and cell, a score that no vector in the cell exceeds."""
    magnitudes = np.abs(queries) @ np.maximum(-corners.min(0), corners.max(0))
    rounding = magnitudes * (len(width) + 2) * np.finfo(np.float64).eps
    within_cell = np.maximum(queries, 0) @ (width - 1) + rounding.astype(np.int64)
    return (queries.astype(np.float64) @ corners.T).astype(np.int64) + within_cell[
        :, None
    ]


def search_with_pruning(
    queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The query numbers, vector numbers and scores of each query's best ``k`` vectors."""
    found = [
        _search_single_query(query, own, vectors, k)
        for query, own in zip(queries, bounds)
    ]
    rows, scores = zip(*found)
    query = np.arange(len(queries)).repeat([len(own) for own in rows])
    return query, np.concatenate(rows), np.concatenate(scores)


def _search_single_query(
    query: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    best = scores = np.zeros(0, np.int64)
    unread = (bounds > INT64_MIN).nonzero()[0]
    portion = 2 * k
    while len(unread):
        highest = bounds[unread]
        cut = max(0, len(unread) - portion)
        is_next = highest >= np.partition(highest, cut)[cut]
        best = np.append(best, unread[is_next])
        scores = np.append(scores, vectors[unread[is_next]] @ query)
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        unread = unread[~is_next & (highest >= scores[-1])]
        portion = 4 * portion
    return best, scores
