"""Running totals over ordered groups of any size.

A window function sends each group to one task, which fails for a global customer ranking or the
history of a hot key. This module range-partitions the rows into blocks of similar size. Each
block is accumulated independently and offset by the totals of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Accumulate ``measures`` within each key, ascending by ``order``, which must have no ties.

    Each measure adds ``running_<name>``, the cumulative sum, and ``total_<name>``, the sum for
    the key; a measure of 1 therefore yields row numbers. ``following`` holds the ``order`` columns
    of the key's next row, or null for its last row. Without keys, all rows form one group.
    """
    # Range boundaries are sampled, so materialize to give both consumers the same blocks.
    blocks = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        ),
        "blocks",
    )
    block_offsets = _compute_block_offsets(blocks, keys, order, measures)
    join_condition = reduce(
        and_,
        [F.col(name).eqNullSafe(F.col("_carried")[name]) for name in (*keys, "_block")],
    )
    # Only a block's first and last keys can span blocks, so at most two rows each are broadcast.
    joined = blocks.join(F.broadcast(block_offsets), join_condition, "left")

    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "following": F.coalesce(
            F.lead(F.struct(*order)).over(window), "_carried.following"
        )
    }
    for name, measure in measures.items():
        offset = F.coalesce(f"_carried.before_{name}", F.lit(0))
        new_cols[f"running_{name}"] = offset + F.sum(measure).over(running_window)
        new_cols[f"total_{name}"] = F.coalesce(
            f"_carried.total_{name}", F.sum(measure).over(full_window)
        )
    return joined.withColumns(new_cols).drop("_block", "_carried")


def _compute_block_offsets(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute each block's offsets, key totals and next sort key for keys that span blocks."""
    summaries = blocks.groupBy(*keys, "_block").agg(
        F.min(F.struct(*order)).alias("_first"),
        *[F.sum(measure).alias(f"_sum_{name}") for name, measure in measures.items()],
    )
    window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        summaries.select(
            *keys,
            "_block",
            F.count("*").over(full_window).alias("n_blocks"),
            F.lead("_first").over(window).alias("following"),
            *[
                F.sum(f"_sum_{name}").over(preceding_window).alias(f"before_{name}")
                for name in measures
            ],
            *[
                F.sum(f"_sum_{name}").over(full_window).alias(f"total_{name}")
                for name in measures
            ],
        )
        .filter(F.col("n_blocks") > 1)
        .select(F.struct("*").alias("_carried"))
    )
