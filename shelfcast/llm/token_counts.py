"""Update token counts incrementally after edits, without re-encoding whole documents.

Each text is split into segments at guaranteed pre-token boundaries, so the segment counts sum to
the text's count. A segment tree stores their lengths and token counts. An edit looks up the
affected segments, with one character of context on each side, re-encodes only those, and updates
their ancestors. The tree is serialized to a column and should be stored alongside the text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    map_packed,
    passthrough_columns,
    pack_columns,
    text_or_empty,
    unpack_columns,
    update_passthrough_column,
)
from shelfcast.llm.vocabulary import SPLIT_PATTERN, read_ranks

SEGMENT_CHARS = 256

# A pre-token always ends between these character pairs, regardless of the surrounding context.
SAFE_BOUNDARY_PATTERN = r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)"

# The tokenizer's built-in splitter overflows its stack on runs of about a million spaces.
MAX_UNSPLIT_CHARS = 100_000


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the tiktoken count for the full text, and its serialized ``token_tree``.

    Null texts are treated as empty and have zero tokens. Rows are counted independently, so
    duplicates and nulls in other columns have no effect. Existing columns with these names are
    overwritten. Empty input returns an empty DataFrame.
    """

    def count_row(counter: _TokenCounter, text: str) -> tuple:
        tree = TokenTree.of(text, counter)
        return tree.n_tokens, tree.to_bytes()

    packed = pack_columns(docs, text=text_or_empty(text_col))
    counted = _map_rows(
        packed, ranks_path, count_row, "n_tokens long, token_tree binary"
    )
    return unpack_columns(counted, "n_tokens", "token_tree")


def attach_edits(
    docs: DataFrame, edits: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Add an ``edits`` array from a table ``(id, seq, start, n_deleted, inserted)``.

    Edits are sorted by ``seq``, with ties broken by the other columns, and are not deduplicated.
    Edits with a null or unmatched id are ignored. Documents that share an id all get its edits.
    """
    edit = F.struct("seq", "start", "n_deleted", "inserted")
    edits_by_id = edits.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    return unpack_columns(
        pack_columns(docs, id=F.col(id_col)).join(edits_by_id, "id", "left"), "edits"
    )


def apply_edits(
    docs: DataFrame,
    ranks_path: str | None = None,
    *,
    edits_col: str = "edits",
    text_col: str = "text",
) -> DataFrame:
    """Apply each row's edits and update its text, ``n_tokens`` and ``token_tree``.

    Trees must come from ``count_tokens`` or an earlier call with the same vocabulary; missing trees
    are built first. Edits are a list of ``(start, n_deleted, inserted)``, measured in code points
    of the text after all preceding edits. Ranges are clamped to the text, and nulls are treated as
    0 or empty. Also adds ``n_tokens_before`` and ``n_reencoded``, the re-encoded code point count.
    """

    def edit_row(
        counter: _TokenCounter, text: str, tree_bytes: bytes | None, edits: list | None
    ) -> tuple:
        tree = (
            TokenTree.restore(text, tree_bytes, counter)
            if tree_bytes
            else TokenTree.of(text, counter)
        )
        n_tokens_before = tree.n_tokens
        n_reencoded = sum(
            tree.edit(
                edit["start"] or 0, edit["n_deleted"] or 0, edit["inserted"] or ""
            )
            for edit in filter(None, edits or ())
        )
        return tree.text, tree.n_tokens, tree.to_bytes(), n_tokens_before, n_reencoded

    has_trees = ("token_tree", "binary") in docs.dtypes
    stored_tree = F.col("token_tree") if has_trees else F.lit(None).cast("binary")
    packed = pack_columns(
        docs, text=text_or_empty(text_col), stored=stored_tree, edits=F.col(edits_col)
    )
    result_schema = """text string, n_tokens long, token_tree binary,
        n_tokens_before long, n_reencoded long"""
    edited = _map_rows(packed, ranks_path, edit_row, result_schema)
    edited = update_passthrough_column(edited, text_col, F.col("text"))
    return unpack_columns(
        edited, "n_tokens", "token_tree", "n_tokens_before", "n_reencoded"
    )


def _map_rows(
    packed: DataFrame, ranks_path: str | None, step: Callable, result_schema: str
) -> DataFrame:
    """Apply ``step`` to each row's non-passthrough columns and replace them with its results."""
    spark = packed.sparkSession
    # Safe to broadcast because read_ranks limits the vocabulary size.
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    passthrough_cols = passthrough_columns(packed)
    arrow_type = to_arrow_type(StructType.fromDDL(result_schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        counter = _TokenCounter(ranks.value)
        for batch in arrays.split_batches(batches, 8 * arrays.CHUNK_BYTES):
            input_rows = zip(*batch.drop_columns(passthrough_cols).to_pydict().values())
            yield batch, pa.array(
                [step(counter, *row) for row in input_rows], arrow_type
            ).flatten()

    return map_packed(packed, map_partition, result_schema)


class _TokenCounter:
    """Splits text into segments and counts their tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.encoding = self._encoding(SPLIT_PATTERN)
        self.boundary = regex.compile(SAFE_BOUNDARY_PATTERN)

    def segments(self, text: str, min_chars: int = SEGMENT_CHARS) -> np.ndarray:
        """Return the code point count and token count of each segment.

        Every segment except the last has at least ``min_chars`` code points.
        """
        counts, start = [], 0
        while start < len(text):
            match = self.boundary.search(text, start + min_chars - 1, concurrent=False)
            end = match.end() if match else len(text)
            counts.append((end - start, self._count(text[start:end])))
            start = end
        return np.array(counts, np.int32).reshape(-1, 2)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _count(self, text: str) -> int:
        if len(text) <= MAX_UNSPLIT_CHARS:
            return len(self.encoding.encode_ordinary(text))
        no_split_encoding = self._encoding(r"(?s).+")
        return sum(
            len(no_split_encoding.encode_ordinary(pretoken))
            for pretoken in regex.findall(SPLIT_PATTERN, text)
        )


class TokenTree:
    """A text and the segment tree of its token counts.

    ``sums[node]`` holds the code point and token counts of a subtree. Node 1 is the root, and node
    n has children 2n and 2n + 1. The second half of the array holds the leaves, which are the
    segments and may be empty.
    """

    def __init__(self, text: str, sums: np.ndarray, counter: _TokenCounter) -> None:
        self.text = text
        self.sums = sums
        self.counter = counter

    @classmethod
    def of(cls, text: str, counter: _TokenCounter) -> "TokenTree":
        """Build a tree by encoding the full text."""
        return cls(text, _build_segment_tree(counter.segments(text)), counter)

    @classmethod
    def restore(
        cls, text: str, tree_bytes: bytes, counter: _TokenCounter
    ) -> "TokenTree":
        """Deserialize a tree produced by ``to_bytes``."""
        sums = np.frombuffer(tree_bytes, "<i4").reshape(-1, 2).copy()
        if sums[1, 0] != len(text):
            raise ValueError("a text was changed without its token tree")
        return cls(text, sums, counter)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage."""
        return self.sums.astype("<i4").tobytes()

    @property
    def n_tokens(self) -> int:
        """Total number of tokens in the text."""
        return int(self.sums[1, 1])

    def edit(self, start: int, n_deleted: int, inserted: str) -> int:
        """Replace a range of the text and return the number of code points re-encoded."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(n_deleted, 0), len(self.text))
        first, region_start = self._segment_at(start - 1)
        last, last_start = self._segment_at(end)
        n_after_region = len(self.text) - last_start - self.sums[last, 0]

        self.text = self.text[:start] + inserted + self.text[end:]
        region = self.text[region_start : len(self.text) - n_after_region]
        n_leaves = last + 1 - first
        if len(region) <= 2 * SEGMENT_CHARS * n_leaves:
            self._overwrite(
                first, last, self.counter.segments(region, -(-len(region) // n_leaves))
            )
        else:
            before = self.sums[len(self.sums) // 2 : first]
            after = self.sums[last + 1 :]
            segments = np.concatenate((before, self.counter.segments(region), after))
            self.sums = _build_segment_tree(segments[segments[:, 0] > 0])
        return len(region)

    def _segment_at(self, position: int) -> tuple[int, int]:
        """Return the leaf index and start offset of the segment at or nearest to ``position``."""
        position = max(0, min(position, len(self.text) - 1))
        node, start = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= start + self.sums[node, 0]:
                node, start = node + 1, start + int(self.sums[node, 0])
        return node, start

    def _overwrite(self, first: int, last: int, segments: np.ndarray) -> None:
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(segments)] = segments
        _update_ancestors(self.sums, first, last)


def _build_segment_tree(segments: np.ndarray) -> np.ndarray:
    n_leaves = 1 << max(0, len(segments) - 1).bit_length()
    sums = np.zeros((2 * n_leaves, 2), np.int32)
    sums[n_leaves : n_leaves + len(segments)] = segments
    _update_ancestors(sums, n_leaves, len(sums) - 1)
    return sums


def _update_ancestors(sums: np.ndarray, first: int, last: int) -> None:
    """Recompute the sums of all ancestors of the leaves in ``[first, last]``."""
    while first > 1:
        first, last = first // 2, last // 2
        children = sums[2 * first : 2 * last + 2]
        sums[first : last + 1] = children[::2] + children[1::2]
