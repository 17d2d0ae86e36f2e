"""Data quality constraints. Each check returns its violations; an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.joins import flag_matches, lookup_join
from earnspan.operators.rows import with_optimizer_barrier, with_exploded_column
from earnspan.sources.scratch import materialize


def repeated_keys(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Return duplicate key combinations with ``n_records`` and any additional measures.

    Nulls are treated as equal; filter them out first if they should be ignored.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_records"), *measures)
    return key_counts.filter(F.col("n_records") > 1)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return ``value`` and ``n_records`` for each duplicated non-null value of ``column``."""
    return repeated_keys(df.select(F.col(column).alias("value")).dropna(), ["value"])


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by ``column_name``."""
    null_columns = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in required_columns]
    )
    return with_exploded_column(
        df, "column_name", F.split(F.nullif(null_columns, F.lit("")), ",")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return ``value`` and ``n_records`` for each non-null value not in ``accepted_values``."""
    invalid = df.filter(~F.col(column).isin(*accepted_values))
    return invalid.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n_records")
    )


def find_orphan_rows(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null ``key`` has no match in ``parents``."""
    non_null_children = children.filter(F.col(key).isNotNull())
    return lookup_join(
        non_null_children, parents.select(key).distinct(), [key], "left_anti"
    )


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of `find_orphan_rows` with their ``n_records``.

    Both sides share one aggregation, so a hot key is partially aggregated before the shuffle.
    """
    child_keys = children.select(key, F.lit(False).alias("_defined"))
    parent_keys = parents.select(key, F.lit(True).alias("_defined"))
    return (
        child_keys.unionByName(parent_keys)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_records"), F.bool_or("_defined").alias("_defined"))
        .filter(~F.col("_defined"))
        .drop("_defined")
    )


def deduplicate_and_flag_conflicts(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Drop exact duplicates and set ``flag_col`` where different rows share a non-null ``key``.

    A row with a unique key cannot be a duplicate or a conflict. Those rows are identified from
    the key column alone, so only the few remaining rows are compared on all columns.
    """
    duplicate_keys = materialize(repeated_keys(df, [key]).select(key), "repeated-keys")
    flagged = with_optimizer_barrier(flag_matches(df, duplicate_keys, key, flag_col))
    is_candidate = F.col(flag_col) | F.col(key).isNull()
    candidates = with_optimizer_barrier(
        flagged.filter(is_candidate).drop(flag_col).distinct()
    )
    checked = flag_matches(
        candidates, repeated_keys(candidates, [key]), key, flag_col, keyed_like=df
    )
    return flagged.filter(~is_candidate).unionByName(checked)
