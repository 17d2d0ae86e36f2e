"""Exact daily active customer and subscription counts, without exploding each id's periods by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.intervals import explode_days, sum_overlapping_intervals
from earnspan.revenue.invoices import END, START, select_paid_periods

_ID_COLUMN_BY_METRIC = {
    "active_customers": "customer_id",
    "active_subscriptions": "subscription_id",
}


def count_daily_active(invoices: DataFrame) -> DataFrame:
    """Count the distinct customers and subscriptions with a paid period covering each day.

    The first sweep-line pass converts each id's periods into non-overlapping intervals. This
    reduces the distinct count to a sum over those intervals, which the second pass computes.
    """
    id_structs = [
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
        for kind, column in enumerate(_ID_COLUMN_BY_METRIC.values())
    ]
    periods = select_paid_periods(invoices, *_ID_COLUMN_BY_METRIC.values()).select(
        START, END, F.inline(F.array(*id_structs))
    )
    active_intervals = sum_overlapping_intervals(
        periods, ["kind", "id"], START, END, {"depth": F.lit(1)}
    ).filter("depth > 0")
    count_exprs = {
        name: ((F.col("kind") == kind) & F.col("id").isNotNull()).cast("int")
        for kind, name in enumerate(_ID_COLUMN_BY_METRIC)
    }
    # Periods with a null id are not counted, but their days must still appear in the report.
    segments = sum_overlapping_intervals(
        active_intervals,
        [],
        "first_day",
        "last_day",
        {**count_exprs, "stretches": F.lit(1)},
    )
    return explode_days(segments).select("day", *_ID_COLUMN_BY_METRIC)
