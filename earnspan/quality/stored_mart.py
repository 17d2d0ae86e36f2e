"""Validate the stored mart, so that corruption introduced after the build is also detected."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.rows import with_optimizer_barrier, union_all
from earnspan.quality.reconciliation import compute_group_totals, find_mismatches
from earnspan.quality.rules import MART, REQUIRED_COLUMNS
from earnspan.revenue.attribution import DIMENSIONS
from earnspan.revenue.mart import (
    MART_KEY,
    aggregate_attributed_terms,
    key_by_cell,
    mart_from_terms,
)
from earnspan.sources.billing import Billing


def find_mart_failures(mart: DataFrame, billing: Billing) -> DataFrame:
    """Validate a mart against its source tables and return the failures (empty if it is valid).

    Each row has ``check_name``, the mart key, ``stored_usd`` and ``expected_usd``. The checks are:

    * ``not_null``: a stored row has a null in a required column.
    * ``reconciles``: a use case and country total differs from the invoiced total; month is null.
    * ``cell``: a row differs between the stored and recomputed marts, or exists in only one.
    """
    terms = with_optimizer_barrier(aggregate_attributed_terms(billing))
    stored = key_by_cell(mart, "stored").withColumn("is_stored", F.lit(True))
    expected = key_by_cell(mart_from_terms(terms), "fresh").withColumn(
        "is_fresh", F.lit(True)
    )
    rows_with_nulls = mart.filter(reduce(or_, map(F.isnull, REQUIRED_COLUMNS[MART])))
    failures = {
        "not_null": rows_with_nulls.select(*MART_KEY, "mrr_usd", F.lit(None)),
        "reconciles": find_mismatches(compute_group_totals(mart, terms)).select(
            F.lit(None), *DIMENSIONS, "amortized_amount", "raw_amount"
        ),
        "cell": stored.join(expected, "cell", "full")
        .filter("NOT (stored <=> fresh AND is_stored <=> is_fresh)")
        .select("cell.*", "stored", "fresh"),
    }
    return union_all(
        df.select(F.lit(check_name), "*").toDF(
            "check_name", *MART_KEY, "stored_usd", "expected_usd"
        )
        for check_name, df in failures.items()
    )
