"""Incremental aggregation of exact monthly totals.

Slices are fixed-scale decimals, so their sums are exact and order-independent. Totals are stored
unrounded and are only rounded when published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.amortize import compute_monthly_totals, aggregate_by_terms


def update_monthly_totals(
    totals: DataFrame | None, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Amortize weighted ``changes`` and merge them into ``totals`` (``None`` on the initial load).

    Groups with no remaining slices are dropped. ``earned`` is null if only null amounts remain.
    """
    deltas = compute_monthly_totals(aggregate_by_terms(changes, keys), keys)
    n_priced = F.sum("n_priced")
    return (
        (deltas if totals is None else totals.unionByName(deltas))
        .groupBy(*keys, "month")
        .agg(
            F.sum("n_slices").alias("n_slices"),
            n_priced.alias("n_priced"),
            F.when(n_priced > 0, F.sum("earned")).alias("earned"),
        )
        .filter(F.col("n_slices") > 0)
    )
