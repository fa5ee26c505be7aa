"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    byte_bpe,
    html_extraction,
    jaccard_join,
    mixing,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    url_filter,
    vector_search,
)
from shelfcast.llm.frames import text_or_empty
from shelfcast.llm.inputs import read_corpus_table
from shelfcast.llm.url_filter import UrlRule

# Weights at the start, middle and end of training. They integrate to 5, 2 and 1: high-weight
# sources decay over time, and low-weight sources are concentrated at the end.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0.5, 0.5, 2.5))

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# URL keywords that commonly indicate gambling, adult, pharmacy and advertising sites.
SPAM_WORDS = "adult ads bets betting casino pills poker porn spam viagra xxx".split()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, pass/fail result and failed rules."""
    return quality_rules.apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.jaccard_components(_read_texts(spark, data_dir)).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document counts and a digest of what remains."""
    return suffix_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    return substring_dedup.remove_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("long").alias("n_passages"),
        "passages",
        F.col("kept_text").alias("text"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled amount and training mix positions, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan = mixing.plan_mix(docs, mixing.round_robin_schedules(CURRICULUM))
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
    ]
    first_position = F.coalesce(F.array_min("positions"), F.lit(float("inf")))
    return plan.select(columns).orderBy(first_position, "doc_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return byte_bpe.encode(_read_texts(spark, data_dir), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template.

    Pages are unlabeled, so the tree is trained on weak labels: the matching rule's verdict if there
    is one, otherwise whether the URL contains a spam word or the page text fails the quality rules.
    """
    url, html = text_or_empty("url"), F.col("html")
    rule = url_filter.matching_rule(*url_filter.parse_host_and_path(url), URL_RULES)
    has_spam_word = url.rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    is_low_quality = ~quality_rules.evaluate_text_quality(
        F.regexp_replace(html, "<[^<>]*>", " ")
    )["kept"]
    should_block = F.coalesce(
        rule["verdict"] == "block",
        F.when(has_spam_word, True).when(html.isNotNull(), is_low_quality),
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return url_filter.classify_urls(pages, should_block, URL_RULES).drop("url", "html")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_articles(pages)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by inner product for each vector whose ID is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
