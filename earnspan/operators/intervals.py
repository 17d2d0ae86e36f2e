"""Operators on closed date intervals that avoid self-joins.

Window functions run after aggregating to one row per key and day or month, so the size of a window
partition is bounded by the number of calendar days, however many input rows the key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import MONTHS, month_of, period_range
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import with_exploded_column
from earnspan.operators.sums import sum_expanded


def sum_overlapping_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum overlapping intervals into date ranges with constant totals, using a sweep line.

    Each interval contributes its ``measures`` from ``start_col`` through ``end_col``. Returns the
    keys, ``first_day``, ``last_day`` and the total of each measure. A key's ranges are contiguous,
    including the gaps between intervals, and adjacent ranges always differ in at least one total.

    Each interval produces two events regardless of its length: one adds its measures and the other
    subtracts them. Events of back-to-back intervals cancel out before the window is applied.
    """
    start_deltas = [measure.alias(name) for name, measure in measures.items()]
    end_deltas = [(-measure).alias(name) for name, measure in measures.items()]
    events = F.array(
        F.struct(F.col(start_col).alias("first_day"), *start_deltas),
        F.struct(F.date_add(end_col, 1).alias("first_day"), *end_deltas),
    )

    def explode_events(df: DataFrame) -> DataFrame:
        return with_exploded_column(df, "_edge", events).withColumn(
            "_day", F.col("_edge.first_day")
        )

    deltas = {name: F.col("_edge")[name] for name in measures}
    daily_deltas = (
        sum_expanded(
            intervals, keys, explode_events, "_day", deltas, many_keys=bool(keys)
        )
        .withColumnRenamed("_day", "first_day")
        .filter(reduce(or_, [F.col(name) != 0 for name in measures]))
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_deltas.select(
        *keys,
        "first_day",
        F.date_sub(F.lead("first_day").over(window), 1).alias("last_day"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in measures],
    ).filter(F.col("last_day").isNotNull())


def explode_days(date_ranges: DataFrame) -> DataFrame:
    """Explode the date ranges from `sum_overlapping_intervals` into one row per ``day``."""
    offsets = F.sequence(F.lit(0), F.datediff("last_day", "first_day"))
    return (
        with_exploded_column(date_ranges, "_offset", offsets)
        .withColumn("day", F.date_add("first_day", "_offset"))
        .drop("_offset", "first_day", "last_day")
    )


def explode_months(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return one row per ``month`` from ``start`` through ``end``; none if months are reversed."""
    return (
        with_exploded_column(df, "_month", period_range(start, end))
        .withColumn("month", MONTHS.first_day(F.col("_month")))
        .drop("_month")
    )


def fill_missing_months(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill the gaps in time series that have one row per key and ``month``.

    Added months are null in every other column.
    """
    measures = [name for name in series.columns if name not in (*keys, "month")]
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    spans = series.withColumns(
        {
            "_own": F.col("month"),
            "_until": F.coalesce(F.date_sub(next_month, 1), "month"),
        }
    )
    is_original = F.col("month") == F.col("_own")
    return explode_months(spans, F.col("_own"), F.col("_until")).select(
        *keys,
        "month",
        *[F.when(is_original, F.col(name)).alias(name) for name in measures],
    )


def overlap_join(
    df: DataFrame, start_col: str, end_col: str, periods: DataFrame
) -> DataFrame:
    """Join rows to the periods of a calendar table that they overlap.

    ``periods`` has ``period_start`` and ``period_end``; periods may be irregular, leave gaps or
    overlap. A pair matches if ``start_col <= period_end`` and ``end_col >= period_start``. Rows
    and periods that end in an earlier month than they start match nothing.

    Both sides are exploded by month and equi-joined to avoid a nested loop join. A pair that
    shares several months is deduplicated by keeping only the first.
    """
    start, end = F.col(start_col), F.col(end_col)
    period_start = F.col("period_start")
    period_end = F.col("period_end")
    candidates = lookup_join(
        with_exploded_column(df, "_month", period_range(start, end)),
        with_exploded_column(periods, "_month", period_range(period_start, period_end)),
        ["_month"],
        "inner",
    )
    is_first_shared_month = F.col("_month") == MONTHS.number(
        F.greatest(start, period_start)
    )
    overlaps = (start <= period_end) & (end >= period_start)
    return candidates.filter(is_first_shared_month & overlaps).drop("_month")


def find_best_covering_rank(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    day_col: str,
    start_col: str,
    end_col: str,
    rank: Column,
) -> DataFrame:
    """Find the minimum ``rank`` of the intervals covering each distinct key and day in ``points``.

    Returns the key, the day and ``best``; days not covered by any interval of the key are omitted.

    The requested days are encoded as one bitmask per key and month, then collected into one map
    per key, so each interval joins to a single row regardless of the number of points. Intervals
    covering the same requested days are then aggregated to their minimum rank, which leaves at
    most 496 rows per key and month.
    """
    month = F.col("month")
    point_masks = (
        points.filter(F.col(day_col).isNotNull())
        .groupBy(key, month_of(day_col).alias("month"))
        .agg(F.bit_or(_day_bit(F.col(day_col))).alias("_days"))
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "_days"))).alias("_masks")
        )
    )
    joined = lookup_join(
        intervals.select(key, start_col, end_col, rank.alias("best")),
        point_masks,
        [key],
        "inner",
    )
    interval_mask = 2 * _day_bit(F.least(end_col, F.last_day(month))) - _day_bit(
        F.greatest(start_col, month)
    )
    best_by_mask = (
        explode_months(joined, F.col(start_col), F.col(end_col))
        .withColumn("_days", F.col("_masks")[month].bitwiseAND(interval_mask))
        .filter(F.col("_days") != 0)
        .groupBy(key, month, "_days")
        .agg(F.min("best").alias("best"))
    )
    return (
        with_exploded_column(best_by_mask, "_offset", F.sequence(F.lit(0), F.lit(30)))
        .filter(F.getbit("_days", "_offset") == 1)
        .groupBy(key, F.date_add(month, "_offset").alias(day_col))
        .agg(F.min("best").alias("best"))
    )


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day) - 1)
