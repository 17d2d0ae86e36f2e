"""Graph algorithms implemented as iterative joins.

Both operators shorten paths geometrically, so the number of iterations is logarithmic in the
length of the longest path. Each iteration is materialized to shared storage, which truncates the
lineage and lets the job survive the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import union_all
from earnspan.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node`` → ``parent`` edges to their roots using pointer doubling.

    The edges must form a forest: one row per node that has a parent, and no cycles. Returns
    ``node``, ``root`` and ``depth`` for those nodes. Resolved nodes are not rewritten in later
    iterations.
    """
    unresolved = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(True).alias("open"),
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = union_all([unresolved, *resolved]).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "open").alias("onward"),
        )
        updated = lookup_join(unresolved, next_hops, ["root"]).select(
            "node",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.open", F.lit(False)).alias("open"),
        )
        updated = materialize(updated, "roots")
        resolved.append(updated.filter(~F.col("open")))
        unresolved = updated.filter("open")
        if unresolved.isEmpty():
            return union_all(resolved).drop("open")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``a`` – ``b`` with its component's minimum node.

    Returns ``node`` and ``component`` for all nodes except the minimum ones, which are their own
    label. This is the alternating star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and a node's neighbours are
    only aggregated to their minimum, never collected into a list.
    """
    oriented_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    stars = materialize(oriented_edges.distinct(), "edges")
    while True:
        stars = materialize(
            _small_star(_large_star(stars.drop("moved")), stars), "stars"
        )
        if stars.filter("moved").isEmpty():
            return stars.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, keyed_like: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_rewired = F.col("low") != F.col("least")
    return (
        lookup_join(edges, min_neighbours, ["high"], "inner", keyed_like=keyed_like)
        .select(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
