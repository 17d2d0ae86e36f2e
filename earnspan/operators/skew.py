"""Input size estimation and hot key detection.

The estimates only affect how a job is partitioned. They never change its result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = tuple[str, ...]

# Target sample size per shuffle partition, regardless of table size.
_SAMPLE_BYTES_PER_PARTITION = 2**15
_LEAST_SAMPLE_BYTES = 4 * 2**20
_LEAST_SAMPLE_FRACTION = 1e-4
# Keys with fewer sampled rows than this may be sampling noise.
_LEAST_SAMPLED_ROWS = 50
# Salts are hashed to partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8
# Minimum size of a row in a broadcast table, however well it compresses on disk.
_LEAST_ROW_BYTES = 16
# Compressed rows grow about 50x when they are expanded and grouped in memory.
_GROUPED_BYTES_PER_PARTITION = 4 * 2**20
# With one group per row, this many rows fill a hash table of about 50 MB.
_GROUPED_ROWS_PER_PARTITION = 400_000
# Spark streams a task's shuffle output to at most this many partitions; above that it buffers it.
_STREAMED_PARTITIONS = 200
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Cached skew profiles for each DataFrame, by shuffle partition count and key.
_profile_cache: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()


def has_small_input(df: DataFrame) -> bool:
    """Return whether the combined source tables of ``df`` are under the broadcast threshold."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is under the broadcast threshold by both input size and row count."""
    max_rows = _get_broadcast_threshold(df) // _LEAST_ROW_BYTES
    return has_small_input(df) and df.count() <= max_rows


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_grouping_partitions(df: DataFrame) -> int:
    """Estimate a partition count that bounds input size per partition and keeps all cores busy."""
    input_bytes = _estimate_input_bytes(df)
    shuffle_partitions = get_shuffle_partitions(df)
    if input_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(shuffle_partitions, cores),
        math.ceil(input_bytes / _GROUPED_BYTES_PER_PARTITION),
    )


def estimate_expansion_partitions(df: DataFrame, fan_out: Column) -> int:
    """Estimate a partition count that bounds rows per partition after expanding by ``fan_out``.

    Input size is a poor proxy here: it depends on compression and does not reflect the fan-out.
    """
    fraction = _get_sample_fraction(df)
    (sampled_fan_out,) = df.sample(fraction, seed=0).agg(F.sum(fan_out)).first()
    return math.ceil((sampled_fan_out or 0) / fraction / _GROUPED_ROWS_PER_PARTITION)


def estimate_intermediate_partitions(
    df: DataFrame, target_partitions: int
) -> int | None:
    """Return the partition count for an intermediate shuffle, or ``None`` if it would not help.

    Shuffling directly to ``target_partitions`` can make a scan task buffer its whole split, which
    may be ten million rows or more. An intermediate shuffle helps as long as its partitions are
    smaller than the input splits.
    """
    num_splits = _estimate_input_bytes(df) / _get_conf_bytes(
        df, "spark.sql.files.maxPartitionBytes"
    )
    return (
        _STREAMED_PARTITIONS
        if num_splits < _STREAMED_PARTITIONS < target_partitions
        else None
    )


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether a single value of ``key`` would fill over half a shuffle partition."""
    return bool(_get_hot_values(df, (key,)))


def get_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count, or ``None`` if no key needs salting."""
    hash_expr = _digest(keys)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, salt_count in _get_hot_values(df, tuple(keys)).items():
        hashes_by_salt_count[salt_count].append(f"{key_hash}L")
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _get_hot_values(df: DataFrame, key: Key) -> dict[int, int]:
    """Map the hash of each hot value of ``key`` to its salt count.

    To avoid resampling, the other id columns are profiled along with the requested key, and the
    results are cached for the lifetime of the DataFrame.
    """
    lock, profiles_by_partition_count = _profile_cache.setdefault(df, (Lock(), {}))
    with lock:
        profiles = profiles_by_partition_count.setdefault(
            get_shuffle_partitions(df), {}
        )
        if key not in profiles:
            id_keys = [(name,) for name in df.columns if name.endswith("_id")]
            profiles |= _profile_key_skew(
                df, sorted({key, *id_keys}.difference(profiles))
            )
        return profiles[key]


def _profile_key_skew(df: DataFrame, keys: Sequence[Key]) -> dict[Key, dict[int, int]]:
    """Detect hot values from a sample. Each key has fewer than ``2 * num_partitions`` of them."""
    num_partitions = get_shuffle_partitions(df)
    # The constant at the end of the array yields the total number of sampled rows.
    hashes_expr = (
        f"posexplode(array({', '.join(map(_digest, keys))}, 0L)) AS (number, digest)"
    )
    counts = (
        df.select(*{name for key in keys for name in key})
        .sample(_get_sample_fraction(df), seed=0)
        .selectExpr(hashes_expr)
        .groupBy("number", "digest")
        .count()
        .filter(F.col("count") >= _LEAST_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(2 * num_partitions * len(keys) + 1)
    )
    salt_counts: dict[Key, dict[int, int]] = {key: {} for key in keys}
    for key_index, key_hash, count in counts:
        partition_load = count * num_partitions / counts[0]["count"]
        if key_index < len(keys) and partition_load > 0.5:
            salt_counts[keys[key_index]][key_hash] = 2 ** math.ceil(
                math.log2(_SALTS_PER_PARTITION * partition_load)
            )
    return salt_counts


def _get_sample_fraction(df: DataFrame) -> float:
    target_bytes = max(
        _LEAST_SAMPLE_BYTES, get_shuffle_partitions(df) * _SAMPLE_BYTES_PER_PARTITION
    )
    return min(
        1.0,
        max(_LEAST_SAMPLE_FRACTION, target_bytes / max(1, _estimate_input_bytes(df))),
    )


def _digest(keys: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")


def _get_conf_bytes(df: DataFrame, name: str) -> int:
    setting = df.sparkSession.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the size of a DataFrame's sources from plan statistics, without running a job.

    PySpark has no public API for this. If the plan is inaccessible, the input is treated as
    large, which costs a sample but is always safe.
    """
    if not hasattr(df, "_jdf"):
        return math.inf
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
