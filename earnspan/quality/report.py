"""Summarize all data quality check results in a single table.

A report has one row per check, with ``table_name``, ``column_name``, ``check_name``, a
``failures`` count and a ``passed`` flag. A table's row-level checks share one scan, and its
uniqueness, foreign key and accepted-value checks share another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.rows import with_optimizer_barrier, union_all
from earnspan.quality.reconciliation import compute_group_totals, find_mismatches
from earnspan.quality.rules import (
    MART,
    REQUIRED_COLUMNS,
    accepted_values,
    get_foreign_keys,
)
from earnspan.revenue.attribution import attributed
from earnspan.revenue.invoices import is_dated_outside_period
from earnspan.revenue.mart import aggregate_attributed_terms, mart_from_terms
from earnspan.session import run_concurrently
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import PRIMARY_KEY
from earnspan.sources.scratch import materialize

# Identifies a check within a table: (column name, check name).
Check = tuple[str, str]

_CHECK_KEY = ("table_name", "column_name", "check_name")


def source_report(billing: Billing) -> DataFrame:
    """Return the check results for the five staged tables."""
    return _aggregate_failures(_count_source_failures(billing))


def mart_report(
    billing: Billing,
    mart: DataFrame | None = None,
    attributed_invoices: DataFrame | None = None,
) -> DataFrame:
    """Return the not-null and reconciliation check results for the mart.

    If ``mart`` is omitted, it is built from the sources. Otherwise, the output of
    `attributed_once` can be passed as ``attributed_invoices`` to avoid recomputing it.
    """
    if mart is None:
        terms = with_optimizer_barrier(aggregate_attributed_terms(billing))
        mart = with_optimizer_barrier(mart_from_terms(terms))
    else:
        terms = (
            attributed(billing, *INVOICE_TERMS)
            if attributed_invoices is None
            else attributed_invoices
        )
    reconciliation_check = ("mrr_usd", "reconciles")
    mismatches = find_mismatches(compute_group_totals(mart, terms)).select(
        *map(F.lit, (MART, *reconciliation_check, 1))
    )
    return _aggregate_failures(
        [
            _count_failures(
                MART, mart, _build_not_null_checks(MART), [reconciliation_check]
            ),
            mismatches,
        ]
    )


def build_quality_report(billing: Billing, mart: DataFrame | None = None) -> DataFrame:
    """Materialize the source and mart reports concurrently and return their union."""
    tasks = [
        lambda: materialize(source_report(billing), "source-report"),
        lambda: materialize(mart_report(billing, mart), "mart-report"),
    ]
    return union_all(run_concurrently(billing.spark, tasks))


def _count_source_failures(billing: Billing) -> Iterator[DataFrame]:
    for table in PRIMARY_KEY:
        df = billing[table]
        conditions = _build_not_null_checks(table)
        if table == "invoices":
            conditions["invoice_date", "date_in_period"] = is_dated_outside_period()
        yield _count_failures(table, df, conditions, _get_value_checks(table))
        yield _count_value_failures(billing, table)


def _get_value_checks(table: str) -> list[Check]:
    """Return the table's checks that are evaluated per distinct value rather than per row."""
    return [
        (PRIMARY_KEY[table], "unique"),
        *[(column, "accepted_values") for column in accepted_values(table)],
        *[(column, "relationships") for column in get_foreign_keys(table)],
    ]


def _count_value_failures(billing: Billing, table: str) -> DataFrame:
    """Unpivot the checked columns in one scan, union with the parent keys and count failures."""
    checks = _get_value_checks(table)
    accepted = accepted_values(table)
    value_exprs = [
        (
            F.when(~F.col(column).isin(*accepted[column]), F.col(column))
            if check_name == "accepted_values"
            else F.col(column)
        )
        for column, check_name in checks
    ]
    unpivoted = billing[table].select(F.posexplode(F.array(*value_exprs)), F.lit(False))
    parent_keys = [
        billing[parent].select(
            F.lit(checks.index((column, "relationships"))), column, F.lit(True)
        )
        for column, parent in get_foreign_keys(table).items()
    ]
    column, check_name = (
        F.lit(list(labels))[F.col("check")] for labels in zip(*checks)
    )
    failures = F.when(check_name == "relationships", F.col("n_rows")).otherwise(1)
    return (
        union_all(
            df.toDF("check", "value", "is_defined") for df in (unpivoted, *parent_keys)
        )
        .filter(F.col("value").isNotNull())
        .groupBy("check", "value")
        .agg(F.count("*").alias("n_rows"), F.bool_or("is_defined").alias("is_defined"))
        .filter(
            ~F.col("is_defined") & ((check_name != "unique") | (F.col("n_rows") > 1))
        )
        .select(F.lit(table), column, check_name, failures)
    )


def _build_not_null_checks(table: str) -> dict[Check, Column]:
    return {
        (column, "not_null"): F.isnull(column) for column in REQUIRED_COLUMNS[table]
    }


def _count_failures(
    table: str,
    df: DataFrame,
    conditions: Mapping[Check, Column],
    other_checks: Sequence[Check],
) -> DataFrame:
    """Count the rows matching each failure condition, and emit zero counts for ``other_checks``."""
    counts = [*map(F.count_if, conditions.values()), *[F.lit(0)] * len(other_checks)]
    stack_rows = [
        f"'{table}', '{column}', '{check_name}', counts[{i}]"
        for i, (column, check_name) in enumerate([*conditions, *other_checks])
    ]
    return df.agg(F.array(*counts).alias("counts")).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    )


def _aggregate_failures(failure_counts: Iterable[DataFrame]) -> DataFrame:
    return (
        union_all(df.toDF(*_CHECK_KEY, "failures") for df in failure_counts)
        .groupBy(*_CHECK_KEY)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
