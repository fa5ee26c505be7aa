import pytest
from pyspark.sql import functions as F

from shelfcast.llm.queries import URL_RULES, url_verdicts
from shelfcast.llm.url_filter import TreeSettings, classify_urls
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df

LABELLED_URL_SCHEMA = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/a" * 50_000
    expected = [
        (
            "https://A.Example.COM/en/x?y=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/#",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://a.org" + long_path, "a.org", long_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = make_df(spark, [(row[0], None) for row in expected], LABELLED_URL_SCHEMA)
    pages_df = corpus.with_conflicting_columns(pages_df, "host", "segments")
    result_df = classify_urls(
        pages_df, F.col("bad"), URL_RULES, TreeSettings(max_depth=1)
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_generalises_merges_and_classifies_templates(spark):
    rows = [(f"http://a.org/news/{n}.html", n % 10 == 0) for n in range(60)]
    rows += [
        (f"http://a.org/blog/{word}", n % 8 == 0)
        for n, word in enumerate("abcdefghijklmnop")
    ]
    rows += [(f"http://a.org/tag/t{n}", n > 0) for n in range(20)] + [
        ("http://a.org/tag/x", None)
    ]
    rows += [(f"http://b.org/tag/t{n}", False) for n in range(6)] + [
        ("http://c.org/once", True)
    ]
    result_df = classify_urls(make_df(spark, rows, LABELLED_URL_SCHEMA), F.col("bad"))
    host_bad_share = (27 + 2 * 0.2) / (96 + 2)
    expected = [
        ("a.org", "/*/*", "allow", (8 + 2 * host_bad_share) / (76 + 2), 76),
        ("a.org", "/tag/*", "block", (19 + 2 * host_bad_share) / (20 + 2), 21),
        ("b.org", "/tag/*", "allow", 2 * 0.05 / (6 + 2), 6),
        ("c.org", "/*", "allow", (1 + 2 * 1.4 / 3) / (1 + 2), 1),
    ]
    assert_rows_equal(
        result_df.groupBy("host", "template", "verdict", "bad_share").count(), expected
    )


def test_distinguishes_path_branches_at_any_depth(spark):
    prefixes = {"a.org": "/en/news/2024/05", "b.org": "/a" * 2_000}
    rows = [("http://c.org" + "/a" * 9, None)]
    expected = [("c.org", "/*" * 9, "allow", 1)]
    for host, prefix in prefixes.items():
        template = prefix.replace("2024/05", "*/*")
        for suffix, verdict in (
            ("/casino/x", "block"),
            ("/sport/x", "allow"),
            ("", "allow"),
        ):
            rows += [(f"http://{host}{prefix}{suffix}", verdict == "block")] * 20
            expected.append((host, template + suffix, verdict, 20))
    result_df = classify_urls(make_df(spark, rows, LABELLED_URL_SCHEMA), F.col("bad"))
    assert_rows_equal(
        result_df.groupBy("host", "template", "verdict").count(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_df(spark, [], LABELLED_URL_SCHEMA), F.col("bad")).collect()
        == []
    )


def test_query_matches_sql_for_rule_based_verdicts(spark, data_root):
    actual = url_verdicts(spark, str(data_root / "sf0.01")).collect()
    expected = corpus.sql_rows("url_rule_verdicts", data_root / "sf0.01")
    assert_rows_equal(
        [(*row[:4], row.rule and row.verdict) for row in actual], expected
    )
    allowed_by_model = [row.verdict == "allow" for row in actual if row.rule is None]
    assert sum(allowed_by_model) / len(allowed_by_model) == pytest.approx(1, abs=0.1)
