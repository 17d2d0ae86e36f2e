"""Connected components of sparse similarity graphs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.llm.frames import stored, stored_briefly
from earnspan.operators.graph import connected_components


def label_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node id it can reach.

    Edges ``(a, b)`` are hash-partitioned into groups of about ``edges_per_task``, and each partition
    is contracted to star graphs locally. Iterative joins then merge the stars across partitions.
    """
    with stored_briefly(edges.select("a", "b"), "links") as stored_edges:
        n_partitions = max(1, math.ceil(stored_edges.count() / edges_per_task))
        star_edges = (
            stored_edges.withColumn(
                "part", F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions))
            )
            .groupBy("part")
            .applyInArrow(
                lambda partition: contract_edges(
                    partition["a"].to_numpy(), partition["b"].to_numpy()
                ),
                "a long, b long",
            )
        )
        if n_partitions > 1:
            return connected_components(star_edges)
        return stored(star_edges.toDF("node", "component"), "components")


def contract_edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Contract each component to a star, linking every other node ``a`` to its smallest node ``b``."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
