"""Byte-level BPE encoding and decoding, run as SQL on one DuckDB connection per partition.

Each distinct word in a batch is exploded into one row per byte. A recursive query joins those rows
to the merge table and merges each word's leftmost lowest-rank pair until none remain. Decoding is
an ordered aggregation. The statements are in the ``sql`` directory. No shuffle is required.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import map_packed, pack_columns, text_or_empty, unpack_columns
from shelfcast.llm.vocabulary import SPLIT_PATTERN, read_ranks

SQL_STATEMENTS = ("contract_leftmost_pair", "contract_distant_pairs", "decode_tokens")
LONG_WORD_BYTES = 256
WORD_BYTES_PER_QUERY = 256 * 1024
TOKENS_PER_QUERY = 512 * 1024
TOKENS_PER_ROW = 4
TEXT_BYTES_PER_BATCH = 1024**2

# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def encode(
    docs_df: DataFrame,
    ranks_path: str | None = None,
    *,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with ``ids``, its tiktoken-compatible token ids.

    No special tokens are used. With ``round_trip``, the same task also decodes the ids into the
    binary column ``decoded``. Null text is treated as empty and produces no ids. Rows are encoded
    independently, so duplicates and nulls in other columns have no effect. Texts and words are
    never truncated. Result columns overwrite input columns of the same name. Empty input returns
    an empty DataFrame.
    """
    vocabulary = _broadcast_vocabulary(docs_df, ranks_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        codec = _Codec(vocabulary.value)
        with codec.connection:
            for batch in batches:
                for start, ids in codec.encode(batch["text"]):
                    results = [ids, codec.decode(ids)] if round_trip else [ids]
                    yield batch.slice(start, len(ids)), results

    packed_df = pack_columns(docs_df, text_col, text=text_or_empty(text_col))
    if round_trip:
        encoded_df = map_packed(
            packed_df, encode_partition, "ids array<int>, decoded binary"
        )
        return unpack_columns(encoded_df, "ids", "decoded")
    return unpack_columns(
        map_packed(packed_df, encode_partition, "ids array<int>"), "ids"
    )


def decode(
    df: DataFrame, ranks_path: str | None = None, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into the binary column ``decoded``.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    vocabulary = _broadcast_vocabulary(df, ranks_path)

    @F.arrow_udf("binary")
    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary.value)
        with codec.connection:
            yield from map(codec.decode, batches)

    ids = F.coalesce(F.col(ids_col), F.array()).cast("array<long>")
    return unpack_columns(pack_columns(df, decoded=decode_partition(ids)), "decoded")


def _broadcast_vocabulary(df: DataFrame, ranks_path: str | None):
    """Broadcast the lookup tables and SQL for ``_Codec``. ``read_ranks`` caps the vocabulary size."""
    ranks = read_ranks(df.sparkSession, ranks_path)
    merges = {
        (ranks[token[:split_pos]] << 32) + ranks[token[split_pos:]]: rank
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    }
    tables = {
        "merges": pa.table(
            {
                "pair": pa.array(merges.keys(), pa.int64()),
                "rank": pa.array(merges.values(), pa.int32()),
            }
        ),
        "tokens": pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "content": pa.array(ranks.keys(), pa.binary()),
                "hex": [token.hex() for token in ranks],
            }
        ),
    }
    sql_dir = files(__package__) / "sql"
    statements = {
        name: (sql_dir / f"{name}.sql").read_text() for name in SQL_STATEMENTS
    }
    return df.sparkSession.sparkContext.broadcast((tables, statements))


class _Codec:
    """Per-task BPE codec, backed by a DuckDB connection with ``merges`` and ``tokens`` tables."""

    def __init__(self, vocabulary: tuple[dict[str, pa.Table], dict[str, str]]) -> None:
        tables, self.statements = vocabulary
        self.tokens = tables["tokens"].combine_chunks().to_batches()[0]
        self.byte_tokens = self._look_up(
            pa.array([bytes([n]) for n in range(256)])
        ).to_numpy()
        self.longest_token = pc.max(pc.binary_length(self.tokens["content"])).as_py()
        # The SQL sets each hash join's build side, as optimizer estimates are poor in recursive queries.
        settings = {"disabled_optimizers": "join_order,build_side_probe_side"}
        self.connection = duckdb.connect(
            config=settings | {"threads": 1, "temp_directory": ""}
        )
        for name, table in tables.items():
            self.connection.from_arrow(table).create(name)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """Encode texts in chunks, yielding each chunk's start index and token ids."""
        chunks = list(
            arrays.batch_ranges(arrays.get_byte_buffers(texts)[1], TEXT_BYTES_PER_BATCH)
        )
        phrases, offsets_by_chunk = zip(
            *[_split_phrases(texts[start:end]) for start, end in chunks]
        )
        phrases = pa.chunked_array(phrases).dictionary_encode().combine_chunks()
        # Release the memory Arrow retains from its hash tables before DuckDB allocates more.
        pa.default_memory_pool().release_unused()
        phrase_ids = self._encode_phrases(phrases.dictionary)
        base_offset = 0
        for (start, _), text_offsets in zip(chunks, offsets_by_chunk):
            yield start, _gather_and_concat(
                phrase_ids, phrases.indices, base_offset + text_offsets
            )
            base_offset += text_offsets[-1]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        decoded = [b""] * len(ids)
        offsets = ids.offsets.to_numpy()
        for start, end in arrays.batch_ranges(offsets, TOKENS_PER_QUERY):
            self.connection.register("positions", _to_token_rows(ids[start:end]))
            for index, content in self.connection.execute(
                self.statements["decode_tokens"]
            ).fetchall():
                decoded[start + index] = content
        return pa.array(decoded, pa.binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        return self.tokens["token"].take(pc.index_in(words, self.tokens["content"]))

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        pretokenize = partial(regex.compile(SPLIT_PATTERN).findall, concurrent=False)
        chunks = [pa.array([], pa.list_(pa.binary()))]
        for start, end in arrays.batch_ranges(
            arrays.get_byte_buffers(phrases)[1], arrays.CHUNK_BYTES
        ):
            texts = (
                phrase.decode(errors="replace")
                for phrase in phrases[start:end].to_pylist()
            )
            chunks.append(pa.array([*map(pretokenize, texts)], pa.list_(pa.binary())))
        words_by_phrase = pa.concat_arrays(chunks)
        words = words_by_phrase.flatten().dictionary_encode()
        pa.default_memory_pool().release_unused()
        word_ids = self._encode_words(words.dictionary)
        return _gather_and_concat(
            word_ids, words.indices, words_by_phrase.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        vocab_ids = self._look_up(words)
        in_vocab = np.asarray(vocab_ids.is_valid())
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        indices = [in_vocab.nonzero()[0]]
        encoded = [
            arrays.to_lists(vocab_ids.drop_null(), np.arange(in_vocab.sum() + 1))
        ]
        for mask, statement, parameters in (
            (~in_vocab & ~is_long, "contract_leftmost_pair", {}),
            (
                ~in_vocab & is_long,
                "contract_distant_pairs",
                {"reach": self.longest_token},
            ),
        ):
            indices.append(mask.nonzero()[0])
            selected = words.take(indices[-1])
            for start, end in arrays.batch_ranges(
                arrays.get_byte_buffers(selected)[1], WORD_BYTES_PER_QUERY
            ):
                encoded.append(
                    self._contract(selected[start:end], statement, parameters)
                )
        return pa.concat_arrays(encoded).take(np.concatenate(indices).argsort())

    def _contract(
        self, words: pa.Array, statement: str, parameters: dict
    ) -> pa.ListArray:
        data, offsets = arrays.get_byte_buffers(words)
        tokens = self.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        symbols = {
            "word": arrays.segment_ids(offsets).astype(np.int32),
            "pos": arrays.concat_ranges(0, np.diff(offsets)).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self.connection.register("symbols", pa.table(symbols))
        merged = self.connection.execute(
            self.statements[statement], parameters
        ).fetchnumpy()
        return arrays.to_lists(
            merged["token"], merged["word"].searchsorted(np.arange(len(offsets)))
        )


def _to_token_rows(ids: pa.ListArray) -> pa.Table:
    """Split each list into rows of ``TOKENS_PER_ROW`` ids, padding its last row with nulls."""
    tokens = ids.flatten()
    offsets = ids.offsets.to_numpy()
    offsets = offsets - offsets[0]
    n_rows = -(-np.diff(offsets) // TOKENS_PER_ROW)
    sequence = np.arange(len(ids), dtype=np.int32).repeat(n_rows)
    pos = (offsets[sequence] + TOKENS_PER_ROW * arrays.concat_ranges(0, n_rows)).astype(
        np.int32
    )
    n_tokens = np.minimum(offsets[sequence + 1] - pos, TOKENS_PER_ROW)
    columns = {
        f"token_{i}": tokens.take(pa.array(pos + i, mask=i >= n_tokens))
        for i in range(TOKENS_PER_ROW)
    }
    return pa.table({"sequence": sequence, "pos": pos, "n_tokens": n_tokens} | columns)


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases, returning the phrases and each text's offset into them.

    Texts are split before each space that is not followed by whitespace. The split pattern always
    starts a new word there, so it only needs to run on the distinct phrases.
    """
    data, offsets = arrays.get_byte_buffers(texts)
    is_whitespace_lead = np.zeros(256, bool)
    is_whitespace_lead[list(WHITESPACE_LEAD_BYTES)] = True
    spaces = (data[:-1] == ord(" ")).nonzero()[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~is_whitespace_lead[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    return arrays.to_binaries(data, boundaries), boundaries.searchsorted(offsets)


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them into one list per segment."""
    gathered = lists.take(indices[offsets[0] : offsets[-1]])
    return arrays.to_lists(
        gathered.values, gathered.offsets.to_numpy()[offsets - offsets[0]]
    )
