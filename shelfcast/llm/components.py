"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each node's minimum neighbour is computed by an aggregation and joined back to its edges, so Spark
can pre-aggregate and split a high-degree node like any other skewed key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import join_aggregate, checkpoint_and_cleanup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(doc, component)`` for a two-column edge list, omitting each component's minimum node."""
    endpoints = F.greatest(*pairs_df.columns).alias("high"), F.least(
        *pairs_df.columns
    ).alias("low")
    edges_df = checkpoint_and_cleanup(
        pairs_df.select(*endpoints).filter("high > low").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_and_cleanup(_small_star(_large_star(edges_df)))
    return edges_df.toDF("doc", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = join_aggregate(
        edges_df, _min_neighbours(edges_df).toDF("low", "least"), "low", how="left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_aggregate(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)"
    )
    counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("down") + F.max("up")).alias("n")
    )
    return counts_df.filter("n > 1").count() == 0
