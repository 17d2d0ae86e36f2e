"""Skew-resistant joins between a large fact table and a dimension table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.rows import with_exploded_column
from earnspan.operators.skew import (
    fits_broadcast,
    has_small_input,
    get_hot_key_salt_counts,
)

# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
_FILTER_WORDS = 2**20
# Offsets of the four bit positions within a key's hash; the lowest bits select the word.
_FILTER_BITS_AT = (32, 38, 44, 50)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Return the result of ``facts.join(dimension, keys, how)`` while mitigating key skew.

    Uses a plain join if the facts are under the session's broadcast threshold, and a broadcast
    join if the dimension is. Otherwise, samples the join keys to detect hot keys that would
    overload a shuffle partition, salts their fact rows and replicates only their dimension rows.
    Sampling affects partitioning only, never the result.

    Unless ``facts`` is a plain scan, pass its source table as ``keyed_like``. That table is
    sampled instead, once for all the lookups that use it.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched dimension rows, as {how!r} would"
        )
    keys = list(keys)
    source_df = facts if keyed_like is None else keyed_like
    if has_small_input(source_df):
        return facts.join(dimension, keys, how)
    if fits_broadcast(dimension):
        # Without the hint, adaptive query execution may fall back to an unsalted shuffle join.
        return facts.join(F.broadcast(dimension), keys, how)

    salt_count = get_hot_key_salt_counts(source_df, keys)
    if salt_count is None:
        return facts.join(dimension, keys, how)
    # The partition id spreads duplicate rows across salts. Unlike a random number, it is
    # independent of row order, so a retried task sends each row to the same partition.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), salt_count)
    replicated = with_exploded_column(
        dimension, "_salt", F.sequence(F.lit(0), salt_count - 1)
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def sparse_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` where few facts match, prefiltering so that the rest skip the shuffle.

    Join types that keep unmatched facts read ``facts`` twice.
    """
    source_df = facts if keyed_like is None else keyed_like
    if has_small_input(source_df) or fits_broadcast(dimension):
        return lookup_join(facts, dimension, [key], how, keyed_like=source_df)
    flagged = flag_candidates(facts, dimension, key, "_candidate")
    is_candidate = F.col("_candidate")
    candidates = flagged.filter(is_candidate).drop("_candidate")
    joined = lookup_join(candidates, dimension, [key], how, keyed_like=source_df)
    if how in ("inner", "left_semi"):
        return joined
    unmatched = flagged.filter(~is_candidate).drop("_candidate")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def flag_candidates(
    facts: DataFrame, lookup_df: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a ``flag`` column that is false only if the row's key is absent from ``lookup_df``.

    The keys are broadcast as a size-bounded Bloom filter, so ``facts`` is not shuffled. The false
    positive rate grows with the number of keys, so an exact join must follow. Null is treated as
    a regular key.
    """
    if facts.schema[key].dataType != lookup_df.schema[key].dataType:
        # Equal values of different types have different hashes.
        return facts.withColumn(flag, F.lit(True))
    key_hash = F.col("_digest")
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS)).alias("_word")
    bit_positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _FILTER_BITS_AT
    ]
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    probe_df, build_df = (
        df.withColumn("_digest", F.xxhash64(key)) for df in (facts, lookup_df)
    )
    bloom_filter = build_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    joined = probe_df.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(*facts.columns, might_contain.alias(flag))


def flag_any_candidates(
    facts: DataFrame, lookups: Mapping[str, DataFrame], flag: str
) -> DataFrame:
    """Apply `flag_candidates` to each key column in ``lookups`` and combine the flags with OR."""
    flagged = facts
    flag_cols = {key: f"{flag}_{key}" for key in lookups}
    for key, flag_col in flag_cols.items():
        flagged = flag_candidates(flagged, lookups[key], key, flag_col)
    return flagged.select(
        *facts.columns, reduce(or_, map(F.col, flag_cols.values())).alias(flag)
    )


def flag_matches(
    facts: DataFrame,
    parents: DataFrame,
    key: str,
    flag: str,
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``flag`` column for whether the key exists in ``parents``, without duplicating rows."""
    parent_keys = parents.select(key).distinct().withColumn(flag, F.lit(True))
    joined = lookup_join(facts, parent_keys, [key], keyed_like=keyed_like)
    return joined.select(*facts.columns, F.col(flag).isNotNull().alias(flag))
