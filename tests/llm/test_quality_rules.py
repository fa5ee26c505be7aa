import random
from collections import Counter

import pytest

from shelfcast.llm.quality_rules import COUNT_COLUMNS, Threshold, apply_quality_rules
from shelfcast.llm.queries import document_quality
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text, split_words


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "a ", "b\n", "#é ", "\n", " ", "😀\t", "\x0b", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n ",
        "x " * 8,
        "x " * 9,
        generate_text(1, 60_000) + " " + generate_text(1, 50),
    ]
    result_df = apply_quality_rules(make_df(spark, enumerate(texts))).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        result_df, [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    )


def test_each_rule_rejects_only_matching_text(spark):
    # The low-quality samples below are synthetic.
    texts = {
        None: generate_text(1, 20),
        "too_short": generate_text(1, 19),
        "repeated_words": " ".join(
            [generate_text(1, 16), generate_text(2, 68), generate_text(1, 16)]
        ),
        "odd_word_length": " ".join(word * 4 for word in corpus.generate_words(1, 40)),
        "symbols": generate_text(1, 60) + " " + "#" * 20,
        "few_stop_words": " ".join(f"item{n}" for n in range(60)),
        "shouting": generate_text(1, 40).upper(),
        "repeated_lines": "\n".join([generate_text(1, 80), *["buy"] * 6]),
        "bullet_list": "\n".join(f"- {generate_text(n, 9)}" for n in range(5)),
        "cut_off_lines": "\n".join(f"{generate_text(n, 9)}..." for n in range(5)),
    }
    result_df = apply_quality_rules(make_df(spark, enumerate(texts.values())))
    expected = [(i, not rule, [rule] if rule else []) for i, rule in enumerate(texts)]
    assert_rows_equal(result_df.select("doc_id", "kept", "failed_rules"), expected)


def test_accepts_exactly_thirty_percent_repeated_words(spark):
    text = " ".join(
        [generate_text(1, 15), "x", generate_text(2, 68), "y", generate_text(1, 15)]
    )
    row = apply_quality_rules(make_df(spark, [(1, text)])).first()
    assert (row.n_words, row.n_repeat_words, row.base_failed, row.kept) == (
        100,
        30,
        False,
        True,
    )


def test_custom_thresholds_extend_base_rules(spark):
    docs_df = make_df(
        spark,
        [
            (1, generate_text(1, 5)),
            (2, generate_text(2, 25).upper()),
            (3, generate_text(3, 40)),
        ],
    )
    result_df = apply_quality_rules(docs_df, [Threshold("too_long", "words", high=30)])
    expected = [(1, True, ["too_short"]), (2, False, []), (3, False, ["too_long"])]
    assert_rows_equal(
        result_df.select("doc_id", "base_failed", "failed_rules"), expected
    )
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("typo", "wordz", low=1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = make_df(spark, [(None, generate_text(1, 30)), (1, None), (1, None)])
    result_df = apply_quality_rules(
        corpus.with_conflicting_columns(docs_df, "KEPT", "n_words")
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    expected = [(None, 30, True), (1, 0, False), (1, 0, False)]
    assert_rows_equal(result_df.select("doc_id", "n_words", "kept"), expected)
    assert apply_quality_rules(make_df(spark, [])).collect() == []


def test_quality_filter_computes_metrics_once_without_shuffle_or_python_udf(
    spark, data_root
):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = corpus.physical_plan(apply_quality_rules(docs_df).filter("kept"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1


def test_quality_query_matches_sql_and_agrees_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = document_quality(spark, str(data_dir)).collect()
    assert_rows_equal(
        [row[:7] for row in rows], corpus.sql_rows("base_quality_counts", data_dir)
    )
    labels = dict(corpus.table_rows(data_dir, "labels", "doc_id", "quality"))
    good_passed = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    bad_passed = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert (
        sum(good_passed) / len(good_passed) > 0.95
        and sum(bad_passed) / len(bad_passed) < 0.1
    )
