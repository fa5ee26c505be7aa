import random

from shelfcast.llm.token_counts import (
    SEGMENT_CHARS,
    apply_edits,
    attach_edits,
    count_tokens,
)
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text

EDIT_SCHEMA = "doc_id long, seq int, start int, n_deleted int, inserted string"


def test_counts_match_reference_tokenizer_across_two_edit_batches(
    spark, library_encode
):
    rng = random.Random(9)

    def make_random_text(n):
        return "".join(rng.choices([*"ae1.'\n\xa0é漢😀", " ", " ", "'ll", "the"], k=n))

    texts = {
        doc_id: make_random_text(rng.choice((0, 5, 300, 3_000))) for doc_id in range(60)
    }
    counts_df = count_tokens(make_df(spark, texts.items()))
    for _ in range(2):
        previous_texts, edits = dict(texts), []
        for seq, doc_id in enumerate(rng.choices(range(55), k=1_000)):
            start = rng.randint(0, len(texts[doc_id]))
            n_deleted = rng.choice((0, 1, 9, 900))
            inserted = make_random_text(rng.choice((0, 1, 3, 700)))
            edits.append((doc_id, seq, start, n_deleted, inserted))
            texts[doc_id] = (
                texts[doc_id][:start] + inserted + texts[doc_id][start + n_deleted :]
            )
        counts_df = apply_edits(
            attach_edits(counts_df, make_df(spark, edits[::-1], EDIT_SCHEMA))
        )
        expected = [
            (
                doc_id,
                text,
                len(library_encode(previous_texts[doc_id])),
                len(library_encode(text)),
            )
            for doc_id, text in texts.items()
        ]
        assert_rows_equal(
            counts_df.select("doc_id", "text", "n_tokens_before", "n_tokens"), expected
        )


def test_small_edit_to_long_text_reencodes_few_segments(spark, library_encode):
    counts_df = count_tokens(
        make_df(spark, [(1, generate_text(1, 100_000)), (2, " " * 1_500_000 + "x")])
    )
    edits_df = make_df(spark, [(1, 1, 300_000, 4, "new")], EDIT_SCHEMA)
    edited_row, unedited_row = (
        apply_edits(attach_edits(counts_df, edits_df)).orderBy("doc_id").collect()
    )
    assert edited_row.n_tokens == len(library_encode(edited_row.text))
    assert 0 < edited_row.n_reencoded < 3 * SEGMENT_CHARS
    assert unedited_row.n_tokens > 0 and unedited_row.n_reencoded == 0


def test_handles_edge_case_rows_invalid_edits_and_conflicting_columns(spark):
    docs_df = make_df(spark, [(None, "one"), (1, None), (2, "one"), (2, "one")])
    edits = [(None, 1, 0, 9, ""), (1, None, None, None, "one"), (1, 2, -5, -1, None)]
    edits += [(2, 1, 99, 99, " two")] * 2
    counts_df = count_tokens(
        corpus.with_conflicting_columns(docs_df, "n_tokens", "token_tree", "edits")
    )
    result_df = apply_edits(attach_edits(counts_df, make_df(spark, edits, EDIT_SCHEMA)))
    corpus.assert_conflicting_columns_preserved(result_df)
    expected = [(None, "one", 1), (1, "one", 1), *[(2, "one two two", 3)] * 2]
    assert_rows_equal(result_df.select("doc_id", "text", "n_tokens"), expected)
    assert count_tokens(make_df(spark, [])).collect() == []
