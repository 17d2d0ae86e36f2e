"""Sums over high-cardinality keys, such as customers, with bounded memory per task.

A plain aggregation computes partial sums in the scan task, where a compressed split can expand
to tens of millions of groups. This module repartitions the rows before expanding them, with a
partition count that scales with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.rows import with_optimizer_barrier
from earnspan.operators.skew import (
    estimate_expansion_partitions,
    estimate_grouping_partitions,
    has_small_input,
    estimate_intermediate_partitions,
)


def sum_expanded(
    df: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    period: str,
    measures: Mapping[str, Column],
    *,
    many_keys: bool,
    fan_out: Column | None = None,
) -> DataFrame:
    """Sum the ``measures`` of ``expand(df)`` per key and ``period``.

    ``expand`` turns each row into any number of dated rows and preserves its columns. If that
    number varies by row, pass it as ``fan_out`` so that the partition count accounts for it. With
    ``many_keys``, large inputs end up partitioned by key, so a window over it needs no shuffle.

    Partial sums are computed per key and input partition first, so no task receives more rows of
    a hot key than one input partition held.
    """
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    if not many_keys or has_small_input(df):
        return expand(df).groupBy(*keys, period).agg(*sum_exprs)
    num_partitions = estimate_grouping_partitions(df)
    if fan_out is not None:
        num_partitions = max(num_partitions, estimate_expansion_partitions(df, fan_out))
    source_df = df.withColumn("_origin", F.spark_partition_id())
    if intermediate_partitions := estimate_intermediate_partitions(df, num_partitions):
        # Without the barrier, Spark would collapse consecutive repartitions into the last one.
        source_df = with_optimizer_barrier(
            source_df.repartition(intermediate_partitions, *source_df.columns)
        )
    repartitioned = source_df.repartition(num_partitions, *keys, "_origin")
    partial_sums = (
        expand(repartitioned).groupBy(*keys, "_origin", period).agg(*sum_exprs)
    )
    total_exprs = [
        F.sum(name).cast(partial_sums.schema[name].dataType).alias(name)
        for name in measures
    ]
    return (
        partial_sums.repartition(num_partitions, *keys)
        .groupBy(*keys, period)
        .agg(*total_exprs)
    )
