"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step: link neighbours of every node to the least of its neighbourhood.

    With ``keep_larger`` the neighbours above the node move, otherwise the node itself
    and the neighbours below it. The least neighbour comes from a grouped aggregate and
    a join, so a node with very many neighbours never sits in one task.
    """
    if keep_larger:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    moved = around.join(least, "a")
    if keep_larger:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The root (least node) of every node that has an edge.

    ``edges`` holds nodes ``a`` and ``b`` (long), in any direction and repeated or not.
    Alternating star steps shrink every component to a star around its least node in
    about log(n) rounds; each round is written to the checkpoint folder, so lineage stays
    short and a lost executor costs one round at most. Returns ``node``, ``root``.
    """
    edges = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("a") % 1000003)
        ).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _linked_to_least(_linked_to_least(edges, True), False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
