import base64
import hashlib
import random

import pyarrow as pa

from shelfcast.llm.byte_bpe import _to_token_rows, decode, encode
from shelfcast.llm.queries import token_round_trip
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text


def test_encode_matches_tiktoken_and_round_trips(spark, library_encode):
    rng = random.Random(6)
    parts = [*"ae1.'\n\t\0\x1c\x85\xa0 　—é漢😀", " ", " ", " ", "'s", "'ll", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "<|endoftext|>",
        generate_text(1, 200_000),
        "a" * 20_001,
        " " * 999 + "x",
    ]
    texts += [
        "".join(rng.choices(chars, k=2_000))
        for chars in ("etaoinsh", "ab", "019", "-=")
    ]
    result_df = encode(make_df(spark, enumerate(texts)), round_trip=True)
    expected = [
        (i, library_encode(text), (text or "").encode()) for i, text in enumerate(texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_merges_leftmost_lowest_rank_pair(spark, tmp_path):
    tokens = [bytes([n]) for n in range(256)] + [b"bc", b"aa", b"ab", b"xyz"]
    lines = [
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    ]
    (tmp_path / "ranks").write_text("".join(lines))
    docs_df = make_df(spark, [("aaa",), ("abc",), ("xyz",), ("xyzx",)], "text string")
    result_df = encode(docs_df, (tmp_path / "ranks").as_uri())
    assert_rows_equal(
        result_df, [([257, 97],), ([97, 256],), ([259],), ([120, 121, 122, 120],)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, library_encode):
    docs_df = make_df(spark, [(None, "Hello"), (1, "x"), (1, "x")])
    result_df = decode(
        encode(corpus.with_conflicting_columns(docs_df, "ids", "decoded"))
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "decoded"), [(None, b"Hello"), (1, b"x"), (1, b"x")]
    )
    ids_df = make_df(
        spark, enumerate([None, [], [10**6], [1, None]]), "n long, ids array<int>"
    )
    assert_rows_equal(
        decode(ids_df).drop("ids"), [(0, b""), (1, b""), (2, None), (3, None)]
    )
    assert encode(make_df(spark, [])).collect() == []


def test_round_trip_query_matches_tiktoken(spark, data_root, library_encode):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or ""))
        for doc_id, text in corpus.table_rows(
            data_root / "sf0.001", "documents", "doc_id", "text"
        )
        for ids in [library_encode(text)]
    ]
    assert_rows_equal(token_round_trip(spark, str(data_root / "sf0.001")), expected)


def test_decoding_packs_up_to_four_tokens_per_row():
    rows = _to_token_rows(pa.array([[9], [1, 2, 3, 4, 5], [], [6]])[1:]).to_pylist()
    assert [tuple(row.values()) for row in rows] == [
        (0, 0, 4, 1, 2, 3, 4),
        (0, 4, 1, 5, None, None, None),
        (2, 5, 1, 6, None, None, None),
    ]
