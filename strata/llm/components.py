"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import checkpointed


def _point_to_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of every node to the least node among them and the node itself.

    ``larger_only`` keeps the neighbours above the node (edges read both ways);
    otherwise the neighbours below it are kept, together with the node.
    Minimum and members are joined rather than collected, so a node with very
    many neighbours is split like any other skewed join key.
    """
    if larger_only:
        upward = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        arcs = upward.unionAll(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = arcs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        pairs = arcs.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
    else:
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        pairs = edges.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).where("high <> low")
        pairs = pairs.unionAll(least.select("high", F.col("root").alias("low")))
    return pairs.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two long columns ``low`` and ``high``; order and repeats do not
    matter, and self-loops and nulls are ignored.  Returns ``node`` and ``root``,
    the least node of its component, one row per node.  An empty table gives an
    empty result.  Rounds grow with the logarithm of the longest path, and each
    one ends in a checkpoint.
    """
    edges = edges.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
    edges = checkpointed(edges.where("low <> high").distinct())
    before = None
    while True:
        edges = checkpointed(_point_to_minimum(_point_to_minimum(edges, larger_only=True), larger_only=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionAll(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
