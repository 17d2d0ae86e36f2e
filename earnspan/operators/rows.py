"""Small row-level helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.skew import get_shuffle_partitions

_COPIES_PER_BLOCK = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Wrap ``df`` in a one-row generator that blocks predicate pushdown and column pruning.

    Pushdown duplicates the expressions a filter references, so dates and amounts get parsed
    again. Pushing different filters into two uses of a DataFrame also prevents shuffle reuse.
    Select the required columns before calling this.
    """
    return df.selectExpr("inline(array(struct(*)))")


def with_exploded_column(df: DataFrame, name: str, values: Column) -> DataFrame:
    """Explode ``values`` into column ``name``, dropping rows where the array is null or empty."""
    return df.select("*", F.explode(values).alias(name))


def repeat_rows(df: DataFrame, count_col: str, *, spread: bool = False) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Copies are generated in blocks, so a large count does not need an equally large array. With
    ``spread``, the blocks are first repartitioned across all tasks, at the cost of a shuffle.
    """
    blocks = with_exploded_column(
        df, "_first", F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_BLOCK))
    )
    if spread:
        blocks = blocks.repartition(get_shuffle_partitions(df))
    block_end = F.least(count_col, F.col("_first") + (_COPIES_PER_BLOCK - 1))
    return with_exploded_column(blocks, "_copy", F.sequence("_first", block_end)).drop(
        count_col, "_first", "_copy"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return _extreme_per_key(df, keys, order, "min")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``."""
    return _extreme_per_key(df, keys, order, "max")


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    """Return the minimum or maximum row for each key by ``order``.

    Unlike a ranking window, an aggregate shuffles only one row per key and task. The remaining
    columns break ties, so the result is deterministic regardless of input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order)]
    agg_expr = F.call_function(agg_func, F.struct(*order, *tiebreak_cols)).alias(
        "_chosen"
    )
    return (
        df.groupBy(*keys).agg(agg_expr).select(*keys, "_chosen.*").select(*df.columns)
    )
