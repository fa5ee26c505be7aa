"""Filter URLs using manual rules and a learned tree of path templates.

Each host's paths form a tree, which is generalised top-down. Segments that look like identifiers
or have low support are replaced with the wildcard ``*``. A branch whose bad-label rate does not
differ significantly from that of its reference sibling is merged with it, and their subtrees are
combined. A template is rejected if its smoothed bad-label rate is high.

The tree is built level by level from counts per distinct path, using aggregations and joins, so a
host's URLs are never collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    ascii_lower,
    join_aggregate,
    pack_columns,
    checkpoint_and_cleanup,
    text_or_empty,
    unpack_columns,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
WILDCARD = "*"

# Matches a number, a name with three consecutive digits, or a long hexadecimal id.
IDENTIFIER_PATTERN = r"^\d+(\.\w+)?$|\d{3}|^[0-9a-fA-F-]{16,}$"

COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalising and classifying path templates."""

    # If set, segments beyond this depth are collapsed into one trailing ``**``.
    max_depth: int | None = None
    # A segment with fewer URLs in its subtree becomes a wildcard.
    min_support: int = 5
    # Branches merge if their bad-label rates are within this many standard errors.
    merge_z: float = 2.0
    # A template's rate is smoothed towards its host's rate, which is smoothed towards
    # ``prior_bad``. Both steps use this pseudo-count.
    prior_labels: float = 2.0
    prior_bad: float = 0.2
    # A template is rejected if its smoothed bad-label rate is at or above this threshold.
    reject_from: float = 0.7


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule (the first on ties), or null."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
    *,
    url_col: str = "url",
) -> DataFrame:
    """Allow or block each URL by its matching rule, falling back to its template.

    ``is_bad`` is the row's label, or null if it is unlabelled. Adds the columns:

    - ``host`` and ``path``;
    - ``rule``: the name of the matching rule, or null;
    - ``verdict``: ``allow`` or ``block``;
    - ``template``, and ``bad_share``, its smoothed bad-label rate.

    A null or malformed URL gets an empty host and path and is classified as usual. A host without
    labels is allowed. Duplicate rows are all counted, and ties for the reference branch go to the
    name that sorts last. Input columns with the names above are overwritten. Empty input returns
    an empty result.
    """
    host, path = parse_host_and_path(text_or_empty(url_col))
    urls = pack_columns(
        pages, host=host, path=path, is_bad=is_bad.cast("boolean").cast("long")
    )
    urls = urls.withColumn("segments", _split_path(F.col("path"), settings.max_depth))
    paths = urls.groupBy("host", "segments").agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.zeroifnull(F.sum("is_bad")).alias("n_bad"),
    )
    templates = checkpoint_and_cleanup(
        _with_bad_rate(
            _with_template(checkpoint_and_cleanup(paths), settings), settings
        )
    )
    classified = urls.join(templates, ["host", "segments"], "left").withColumn(
        "fitting", matching_rule(F.col("host"), F.col("path"), rules)
    )
    tree_verdict = F.when(
        F.col("bad_share") >= settings.reject_from, "block"
    ).otherwise("allow")
    classified = classified.withColumns(
        {
            "rule": F.col("fitting.name"),
            "verdict": F.coalesce("fitting.verdict", tree_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "template", "bad_share"
    )


def _split_path(path: Column, max_depth: int | None) -> Column:
    segments = F.transform(
        F.array_remove(F.split(path, "/"), ""),
        lambda segment: F.when(segment.rlike(IDENTIFIER_PATTERN), WILDCARD).otherwise(
            segment
        ),
    )
    if max_depth is None:
        return segments
    truncated = F.array_append(F.slice(segments, 1, max_depth), "**")
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])


def _with_template(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build path templates top-down. Each iteration reads only paths with remaining segments."""
    paths = paths.withColumns({"template": F.lit(""), "rest": F.col("segments")})
    has_remaining = F.size("rest") > 0
    completed = [paths.filter(~has_remaining)]
    while not (paths := paths.filter(has_remaining)).isEmpty():
        paths = checkpoint_and_cleanup(
            _advance_to_next_branch(paths, settings)
        ).withColumn("segment", F.get("rest", 0))
        names = _branch_names(paths.filter(has_remaining), settings)
        paths = checkpoint_and_cleanup(
            paths.join(names, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat_ws("/", "template", "name"))
            .withColumn("rest", F.slice("rest", 2, F.size("rest")))
            .drop("segment", "name")
        )
        completed.append(paths.filter(~has_remaining))
    return reduce(DataFrame.unionByName, completed).drop("rest")


def _advance_to_next_branch(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append all segments up to the next branching point to the template in one step.

    Below a node with insufficient support, every segment becomes a wildcard. Otherwise, the longest
    common prefix of the node's paths is appended unchanged.
    """
    node_keys = ["host", "template"]
    segment_matches = F.zip_with(
        F.min("rest"), F.max("rest"), lambda a, b: a.eqNullSafe(b)
    )
    nodes = paths.groupBy(*node_keys).agg(
        (F.sum("n_urls") < settings.min_support).alias("is_rare"),
        (F.array_position(F.array_append(segment_matches, False), False) - 1)
        .cast("int")
        .alias("n_shared"),
    )
    wildcards = F.array_repeat(F.lit(WILDCARD), F.size("rest"))
    names = F.when(F.col("is_rare"), wildcards).otherwise(
        F.slice("rest", 1, F.col("n_shared"))
    )
    return (
        join_aggregate(paths, nodes, *node_keys)
        .withColumn("template", F.concat_ws("/", "template", names))
        .withColumn("rest", F.slice("rest", F.size(names) + 1, F.size("rest")))
        .drop("is_rare", "n_shared")
    )


def _branch_names(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each child segment of each template prefix to its literal name or the wildcard."""
    node_keys = ["host", "template"]
    is_rare = F.col("n_urls") < settings.min_support
    children = _sum_counts(paths, *node_keys, "segment").withColumn(
        "branch", F.when(is_rare, WILDCARD).otherwise(F.col("segment"))
    )
    branches = _sum_counts(children, *node_keys, "branch")

    # The reference sibling is the wildcard branch if there is one, otherwise the largest branch.
    priority = F.struct(
        (F.col("branch") == WILDCARD).alias("is_wild"), *COUNT_COLUMNS, "branch"
    )
    reference_branches = branches.groupBy(*node_keys).agg(F.max(priority).alias("main"))
    similar = join_aggregate(branches, reference_branches, *node_keys).filter(
        (F.col("branch") != F.col("main.branch"))
        & _has_similar_bad_rate(F.col("main"), settings.merge_z)
    )
    both_branches = F.explode(F.array("branch", "main.branch")).alias("branch")
    merged = similar.select(
        *node_keys, both_branches, F.lit(WILDCARD).alias("merged_as")
    ).distinct()
    joined = join_aggregate(children, merged, *node_keys, "branch", how="left")
    return joined.select(
        *node_keys, "segment", F.coalesce("merged_as", "branch").alias("name")
    )


def _has_similar_bad_rate(other: Column, max_z: float) -> Column:
    """Compare bad-label rates with a two-proportion z-test. An unlabelled branch never matches."""
    n, bad = F.col("n_labelled"), F.col("n_bad")
    other_n = other["n_labelled"]
    other_bad = other["n_bad"]
    pooled = F.try_divide(bad + other_bad, n + other_n)
    rate_diff = F.abs(F.try_divide(bad, n) - F.try_divide(other_bad, other_n))
    variance = (
        pooled * (1 - pooled) * F.try_divide(n + other_n, n.cast("double") * other_n)
    )
    return rate_diff <= max_z * F.sqrt(variance)


def _with_bad_rate(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_rate(prior: Column | float) -> Column:
        weight = settings.prior_labels
        return (F.col("n_bad") + weight * prior) / (F.col("n_labelled") + weight)

    hosts = _sum_counts(paths, "host").select(
        "host", smooth_rate(settings.prior_bad).alias("of_host")
    )
    templates = join_aggregate(_sum_counts(paths, "host", "template"), hosts, "host")
    rates = templates.select(
        "host", "template", smooth_rate(F.col("of_host")).alias("bad_share")
    )
    return paths.drop(*COUNT_COLUMNS).join(rates, ["host", "template"])
