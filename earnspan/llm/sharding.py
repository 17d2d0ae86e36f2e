"""Shard a corpus with a k-d tree over its metadata.

Each cell is split along its widest dimension at the byte-weighted median until every leaf holds
one shard. This gives evenly sized shards that each cover a narrow range of languages, sources and
lengths, so readers can prune most of them. Medians are exact: they are found by iterative
histogram refinement, collecting only one row per cell to the driver in each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from earnspan.llm.frames import number_rows, stored, stored_briefly
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import with_optimizer_barrier

ROW_OVERHEAD_BYTES = 16

_COORDINATE_BITS = 20
_TIE_BITS = 42
_MAX_KEY = 2 ** (_COORDINATE_BITS + _TIE_BITS)
# Duplicates are co-located as long as they fill no more than this fraction of a shard.
_GROUP_SHARE = 1 / 8


class _MedianSearch(NamedTuple):
    """Key range containing a cell's median; ``wanted`` of its bytes belong left of the split."""

    low: int
    high: int
    rows: int
    wanted: int


def shard_documents(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int = 2**30,
    dimensions: Sequence[str] = ("lang", "source"),
    bins: int = 2**16,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32`` and the assigned ``shard`` and ``slot`` per row.

    The shard count is ``shards`` if given, otherwise derived from ``target_bytes``. A cell covering
    an odd number of shards is split proportionally. The tree splits on size and the ``dimensions``
    columns. Numeric values keep their order, other types are hashed, and null is a valid value.
    ``slot`` is a shuffled, zero-based index within the shard. Histograms use ``bins`` bins per cell.

    ``size`` is the text's UTF-8 byte length (0 if null) plus 16. Identical texts share a shard
    unless their total size exceeds both an eighth of a shard and the largest document. Other ties
    are broken by hash. Duplicate rows each get a slot. Documents are never split, so a shard can
    miss its target by about one document or duplicate group, and small inputs leave some empty.
    """
    if (shards is not None and shards < 1) or target_bytes < 1 or bins < 2:
        raise ValueError(
            "shards and target_bytes must be positive, and bins at least 2"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions) + 1)]
    with stored_briefly(
        _compute_doc_features(docs, dimensions, axes), "measures"
    ) as features_df:
        extents = [F.array(F.min(axis), F.max(axis)) for axis in axes]
        n_rows, total_bytes, max_doc_bytes, *extents = features_df.agg(
            F.count("*"), F.sum("size"), F.max("size"), *extents
        ).first()
        shards = shards or math.ceil((total_bytes or 1) / target_bytes)
        max_group_bytes = max(
            max_doc_bytes or 0, _GROUP_SHARE * (total_bytes or 0) / shards
        )
        points_df = stored(
            _quantize_coordinates(
                features_df, dict(zip(axes, extents)), max_group_bytes
            ),
            "points",
        )

    depth = (shards - 1).bit_length()
    assigned_df = points_df.withColumn("cell", F.lit(0))
    for level in range(depth):
        assigned_df = _split_cells(assigned_df, axes, shards, level, bins)
    shard = (
        F.shiftright(F.col("cell").cast("long") * shards, depth)
        .cast("int")
        .alias("shard")
    )
    sharded_df = assigned_df.select("doc_id", "size", "text_crc32", shard)
    return number_rows(sharded_df, "shard", F.lit(n_rows / shards), "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by shard and sorted by slot.

    ``assignments`` is the output of `shard_documents` for ``docs``. Rows with the same id and text
    are matched to slots by row number. A large shard is written by several tasks, and its file
    names sort in slot order.
    """
    identity_cols = ["doc_id", "size", "text_crc32"]

    def with_join_key(df: DataFrame, *order_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*identity_cols).orderBy(*order_by)
        )
        return df.withColumn("key", F.struct(*identity_cols, row_number.alias("turn")))

    payload_df = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), *_identity_columns()
    )
    assigned_df = with_join_key(payload_df, F.to_json("row")).join(
        with_join_key(assignments, "shard", "slot"), "key"
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def _identity_columns() -> list[Column]:
    encoded = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(encoded).cast("long") + ROW_OVERHEAD_BYTES
    return [F.col("doc_id"), size.alias("size"), F.crc32(encoded).alias("text_crc32")]


def _compute_doc_features(
    docs: DataFrame, dimensions: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.xxhash64(name).cast("double")
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < math.inf, value)

    log_size = F.log1p(F.coalesce(F.octet_length("text"), F.lit(0)))
    coordinates = [log_size, *map(to_coordinate, dimensions)]
    return docs.select(
        *_identity_columns(),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
        *[column.alias(axis) for column, axis in zip(coordinates, axes)],
    )


def _quantize_coordinates(
    features_df: DataFrame, extents: dict[str, list], max_group_bytes: float
) -> DataFrame:
    """Scale axes to one integer range and add a tie-breaker. Identical texts share coordinates."""
    duplicate_groups = (
        features_df.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.sum("size").alias("group_bytes"),
            *map(F.min, extents),
        )
        .filter("copies > 1")
    )

    def quantize(axis: str, low: float | None, high: float | None) -> Column:
        normalized = F.try_divide(
            F.coalesce(f"`min({axis})`", axis) - low, F.lit(high) - low
        )
        return F.coalesce(
            F.floor(normalized * (2**_COORDINATE_BITS - 1)), F.lit(0)
        ).alias(axis)

    salt = F.when(F.col("group_bytes") > max_group_bytes, F.col("doc_id"))
    return lookup_join(
        features_df, stored(duplicate_groups, "copies"), ["digest"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.shiftrightunsigned(F.xxhash64("digest", salt), 64 - _TIE_BITS).alias("tie"),
        *[
            quantize(axis, low or 0.0, high or 0.0)
            for axis, (low, high) in extents.items()
        ],
    )


def _lookup_by_cell(values: Iterable[int]) -> Column:
    """Index a literal array of per-cell values by each row's ``cell``."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[cell]")


def _split_cells(
    assigned_df: DataFrame, axes: Sequence[str], shards: int, level: int, bins: int
) -> DataFrame:
    """Reassign each row from cell ``c`` to child cell ``2c`` or ``2c + 1``.

    Cell ``c`` covers the shards from ``c * shards >> level`` up to the next cell's first shard.
    """
    cells = range(2**level)
    axis_widths = F.array(*[F.max(axis) - F.min(axis) for axis in axes])
    axis_mins = F.array(*map(F.min, axes))
    cell_stats = assigned_df.groupBy("cell").agg(
        F.count("*"), F.sum("size"), axis_mins, axis_widths
    )
    split_axes, searches = {}, {}
    for cell, n_rows, size, lows, widths in cell_stats.collect():
        first_shard, mid_shard, end_shard = (
            (2 * cell + offset) * shards >> level + 1 for offset in range(3)
        )
        split_axes[cell] = axis = widths.index(max(widths))
        low = lows[axis] << _TIE_BITS
        high = (lows[axis] + widths[axis] + 1 << _TIE_BITS) - 1
        searches[cell] = _MedianSearch(
            low,
            high,
            n_rows,
            size * (mid_shard - first_shard) // (end_shard - first_shard),
        )

    coordinate = F.array(*axes)[
        _lookup_by_cell(split_axes.get(cell, 0) for cell in cells).cast("int")
    ]
    keyed_df = assigned_df.withColumn(
        "key", F.shiftleft(coordinate, _TIE_BITS) + F.col("tie")
    )
    medians = _find_weighted_medians(keyed_df, cells, searches, bins)
    is_right_child = F.col("key") > _lookup_by_cell(
        medians.get(cell, _MAX_KEY) for cell in cells
    )
    split_df = keyed_df.withColumn(
        "cell", 2 * F.col("cell") + is_right_child.cast("int")
    ).drop("key")
    # Block predicate pushdown, which would duplicate each level's expression several times.
    return with_optimizer_barrier(split_df)


def _find_weighted_medians(
    keyed_df: DataFrame, cells: range, searches: dict[int, _MedianSearch], bins: int
) -> dict[int, int]:
    """Find the key in each cell at which the cumulative byte size is closest to the target."""
    medians = {}
    key = F.col("key")
    size = F.col("size")
    remaining = F.col("missing")
    while searches:
        cell_searches = [
            searches.get(cell, _MedianSearch(0, -1, 0, 0)) for cell in cells
        ]
        low, high, _, target = map(_lookup_by_cell, zip(*cell_searches))
        bin_width = _lookup_by_cell(
            1 if s.rows <= bins else (s.high - s.low) // bins + 1 for s in cell_searches
        )
        cumulative_size = F.sum("size").over(Window.partitionBy("cell").orderBy("bin"))
        median_bins = (
            keyed_df.filter(key.between(low, high))
            .groupBy("cell", F.call_function("div", key - low, bin_width).alias("bin"))
            .agg(F.min(key), F.max(key), F.count("*"), F.sum(size).alias("size"))
            .withColumn("missing", target - cumulative_size + size)
            .filter((remaining <= size) & ((remaining > 0) | (remaining == target)))
            .collect()
        )
        searches = {}
        for (
            cell,
            _,
            min_key,
            max_key,
            n_rows,
            bin_bytes,
            remaining_bytes,
        ) in median_bins:
            if min_key < max_key:
                searches[cell] = _MedianSearch(
                    min_key, max_key, n_rows, remaining_bytes
                )
            else:
                medians[cell] = (
                    max_key if 2 * remaining_bytes >= bin_bytes else max_key - 1
                )
    return medians
