"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Split each document's sketch into blocks per size band and find the blocks that recur.
2. Prune documents with too many unique blocks to meet the similarity threshold. The rest are
   candidates, which are deduplicated by shingle set.
3. Join each candidate on as many of its rarest blocks as the pigeonhole principle requires. Every
   block selects one of its documents as the pivot, and the documents in a pivot's blocks form its
   neighbourhood. Any two similar sets share a neighbourhood.
4. Verify neighbourhoods in tiles of bounded size, emitting only a spanning forest per tile. If a
   neighbourhood spans several tiles, the sets outside its largest component are then compared with
   all other members, so no connection is missed.

Pairs are never materialized, so shuffles stay linear even if a third of the corpus consists of
near-duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    document_key,
    join_aggregate,
    keyed_texts,
    pack_columns,
    checkpoint_and_cleanup,
    unpack_columns,
)
from shelfcast.llm.parity_sketch import Sets, build_sketch_blocks, spanning_edges
from shelfcast.llm.recurrence import make_records, find_duplicate_records
from shelfcast.operators.ordering import first_per_group

BLOCK_DTYPE = np.dtype([("key", "u8"), ("doc", "i8")])
CANDIDATE_SCHEMA = """doc long, variant long, n_shingles long, shingles binary,
    cuts array<struct<spare: long, keys: array<long>>>"""

# Small sets are weighted as this many shingles, which also bounds the number of sets per tile.
MIN_SET_WEIGHT = 128


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    A document's set contains its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two
    documents share an edge if their intersection is at least ``min_percent`` of their union.
    ``tile_shingles`` only affects how the work is partitioned. Adds the columns:

    - ``n_shingles``: the size of the shingle set;
    - ``component_id``: the smallest id in the document's component, including its own.

    Null or blank text has an empty set and no edges. A row with a null id has no edges and a null
    component. Rows that share an id form one node with the edges of all their texts. A task needs
    memory of about 20 times the size of its longest text. Existing columns with the names above are
    overwritten. Empty input returns an empty DataFrame.
    """
    texts = keyed_texts(docs, id_col, text_col)
    screened, components = _similarity_join(
        texts, shingle_words, min_percent, tile_shingles
    )
    assignments = (
        screened.select(*DOC_KEY, "n_shingles")
        .distinct()
        .join(components, "doc", "left")
    )
    packed = pack_columns(
        docs, **document_key(id_col, text_col), own_id=F.col(id_col).cast("long")
    )
    component_id = F.coalesce("component", "own_id")
    return unpack_columns(
        packed.join(assignments, DOC_KEY), "n_shingles", component_id=component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with the smallest id, per component found by ``jaccard_components``.

    Rows with a null id are deduplicated by exact text.
    """
    texts = keyed_texts(docs, id_col, text_col)
    _, components = _similarity_join(texts, shingle_words, min_percent, tile_shingles)
    key = document_key(id_col, text_col)
    packed = pack_columns(
        docs, **key, apart=F.when(F.col(id_col).isNull(), key["variant"]).otherwise(0)
    )
    unique_docs = first_per_group(packed, ["doc", "apart"], ["variant"])
    duplicates = checkpoint_and_cleanup(
        components.withColumn("apart", F.lit(0).cast("long"))
    )
    return unpack_columns(unique_docs.join(duplicates, ["doc", "apart"], "left_anti"))


def _similarity_join(
    texts: DataFrame, width: int, percent: int, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the screened texts with their set sizes, and each non-root document's component."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    screened = checkpoint_and_cleanup(
        texts.join(
            checkpoint_and_cleanup(_shared_blocks(texts, width, percent)), "doc", "left"
        )
        .withColumn("shared", F.coalesce("shared", F.array()))
        .mapInArrow(
            partial(_screen_candidates, width=width, percent=percent), CANDIDATE_SCHEMA
        )
    )
    candidates = screened.filter(F.size("cuts") > 0).withColumn(
        "digest", F.md5("shingles")
    )
    first_row = F.min_by(F.struct(*screened.columns), F.struct(*DOC_KEY)).alias("first")
    unique_sets = checkpoint_and_cleanup(
        candidates.groupBy("digest").agg(first_row).select("digest", "first.*")
    )
    canonical_docs = unique_sets.select("digest", F.col("doc").alias("component"))
    duplicate_edges = (
        candidates.select("digest", "doc").join(canonical_docs, "digest").drop("digest")
    )

    members = checkpoint_and_cleanup(_neighbourhoods(unique_sets, tile_shingles))
    edges = _verify_candidates(_first_tiles(members), unique_sets, percent)
    components = connected_components(edges.unionAll(duplicate_edges))
    multi_tile_members = members.filter("n_tiles > 1")
    if multi_tile_members.count():
        edges = _verify_candidates(
            _remaining_tiles(multi_tile_members, components, tile_shingles),
            unique_sets,
            percent,
        )
        components = connected_components(edges.unionAll(components))
    return screened, components


def _shared_blocks(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's block keys that occur more than once in the corpus."""

    def build_block_records(batch: pa.RecordBatch) -> np.ndarray:
        blocks = build_sketch_blocks(Sets.of_texts(batch["text"], width), percent)
        doc_ids = batch["doc"].to_numpy()[blocks.rows].repeat(np.diff(blocks.offsets))
        return make_records(BLOCK_DTYPE, key=blocks.keys, doc=doc_ids)

    def to_distinct_table(*records: np.ndarray) -> pa.Table:
        shared = np.concatenate(records)
        shared = shared.take(np.lexsort((shared["key"], shared["doc"])))
        shared = shared.take(arrays.run_offsets(shared["key"], shared["doc"])[:-1])
        return pa.table({"doc": shared["doc"], "key": shared["key"].astype(np.int64)})

    texts_with_id = texts.filter(F.col("doc") != NULL_ID_SENTINEL)
    blocks = find_duplicate_records(
        texts_with_id,
        BLOCK_DTYPE,
        build_block_records,
        to_distinct_table,
        "doc long, key long",
    )
    return blocks.groupBy("doc").agg(F.collect_list("key").alias("shared"))


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set size and, for candidates, the shingles and shared block keys per band.

    ``spare`` is the number of shared blocks that can be omitted from the join.
    """
    for batch in arrays.split_batches(batches):
        sets = Sets.of_texts(batch["text"], width)
        blocks = build_sketch_blocks(sets, percent)
        shared_keys = batch["shared"].flatten().to_numpy().view(np.uint64)
        is_shared = arrays.is_in(blocks.keys, shared_keys)
        n_keys = np.diff(blocks.offsets)
        n_shared = np.diff(arrays.lengths_to_offsets(is_shared)[blocks.offsets])

        # A similar set must match at least one of any slack + 1 blocks; unique blocks never match.
        n_probes = blocks.slack + 1 - (n_keys - n_shared)
        is_candidate = (
            (n_probes > 0)
            & (n_shared > 0)
            & (batch["doc"].to_numpy()[blocks.rows] != NULL_ID_SENTINEL)
        )
        keys = blocks.keys[is_shared & is_candidate.repeat(n_keys)].view(np.int64)
        keys = arrays.to_lists(keys, arrays.lengths_to_offsets(n_shared[is_candidate]))
        n_skippable = pa.array((n_shared - n_probes)[is_candidate])
        bands = pa.StructArray.from_arrays([n_skippable, keys], ["spare", "keys"])
        n_bands = np.bincount(blocks.rows[is_candidate], minlength=len(batch))
        shingles = sets.shingles[(n_bands > 0).repeat(sets.sizes)]
        output_sizes = sets.sizes * (n_bands > 0)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "variant": batch["variant"],
                "n_shingles": sets.sizes,
                "shingles": arrays.to_binaries(
                    shingles, arrays.lengths_to_offsets(output_sizes)
                ),
                "cuts": arrays.to_lists(bands, arrays.lengths_to_offsets(n_bands)),
            }
        )


def _neighbourhoods(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return ``(pivot, doc, weight, n_tiles)`` for each member of each neighbourhood."""
    blocks = sets.select(
        *DOC_KEY,
        F.greatest("n_shingles", F.lit(MIN_SET_WEIGHT)).alias("weight"),
        F.posexplode("cuts").alias("band", "cut"),
    ).select(
        *DOC_KEY, "weight", "band", "cut.spare", F.explode("cut.keys").alias("key")
    )
    key_counts = (
        blocks.groupBy("key")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )

    # Prefix filter: a global block order ensures similar sets both keep their rarest common block.
    rarity_window = Window.partitionBy(*DOC_KEY, "band").orderBy("n_holders", "key")
    n_probes = F.count("*").over(Window.partitionBy(*DOC_KEY, "band")) - F.col("spare")
    probes = checkpoint_and_cleanup(
        join_aggregate(blocks, key_counts, "key")
        .withColumns(
            {"rarity": F.row_number().over(rarity_window), "n_probes": n_probes}
        )
        .filter("rarity <= n_probes")
        .select("key", "doc", "weight", "n_probes")
    )
    # Prefer the document with the fewest unique blocks: it is the likeliest pivot for other keys.
    pivot = F.min_by("doc", F.struct(-F.col("n_probes"), "doc")).alias("pivot")
    members = (
        join_aggregate(probes, probes.groupBy("key").agg(pivot), "key")
        .groupBy("pivot", "doc")
        .agg(F.max("weight").alias("weight"))
    )
    sizes = members.groupBy("pivot").agg(
        F.count("*").alias("n_members"),
        _tile_count(F.sum("weight"), tile_shingles).alias("n_tiles"),
    )
    return join_aggregate(
        members, sizes.filter("n_members > 1").drop("n_members"), "pivot"
    )


def _tile_count(weight: Column, tile_shingles: int) -> Column:
    return F.ceil(F.zeroifnull(weight) / tile_shingles)


def _tile_index(n_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("doc"), n_tiles_col)


def _first_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its neighbourhood and replicate the pivot to all of them."""
    all_tiles = F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1)
    hashed_tile = F.array(_tile_index("n_tiles"))
    tiles = F.when(F.col("doc") == F.col("pivot"), all_tiles).otherwise(hashed_tile)
    assignments = members.select("pivot", "doc", F.explode(tiles).alias("part"))
    return assignments.select(F.xxhash64("pivot", "part"), "doc", "doc").toDF(
        "tile", "doc", "component"
    )


def _remaining_tiles(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build tiles that pair each member outside the largest component with every other member."""
    members = checkpoint_and_cleanup(
        members.join(components, "doc", "left").withColumn(
            "component", F.coalesce("component", "doc")
        )
    )
    weights = members.groupBy("pivot", "component").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("pivot").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        _tile_count(F.sum("weight") - F.max("weight"), tile_shingles).alias(
            "n_stray_parts"
        ),
        _tile_count(F.max("weight"), tile_shingles).alias("n_main_parts"),
    )
    # Bucket ids count up from 0 outside the largest component, and down from -1 inside it.
    is_outside_largest = F.col("component") != F.col("largest")
    bucket = F.when(is_outside_largest, _tile_index("n_stray_parts")).otherwise(
        -1 - _tile_index("n_main_parts")
    )
    min_bucket = F.when(is_outside_largest, -F.col("n_main_parts")).otherwise(0)
    replicated = join_aggregate(
        members, layouts.filter("n_stray_parts > 0"), "pivot"
    ).withColumn("other", F.explode(F.sequence(min_bucket, F.col("n_stray_parts") - 1)))
    tile_id = F.xxhash64("pivot", F.least(bucket, "other"), F.greatest(bucket, "other"))
    return replicated.select(tile_id.alias("tile"), "doc", "component")


def _verify_candidates(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges between components that have similar sets in the same tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        member_sets = Sets.of_binaries(tile["shingles"])
        forest = spanning_edges(member_sets, tile["component"].to_numpy(), percent)
        edges = np.array(list(forest), np.int64).reshape(-1, 2)
        return pa.table({"doc": edges[:, 0], "component": edges[:, 1]})

    tiles_with_shingles = tiles.join(sets.select("doc", "shingles"), "doc")
    return tiles_with_shingles.groupBy("tile").applyInArrow(
        find_edges, "doc long, component long"
    )
