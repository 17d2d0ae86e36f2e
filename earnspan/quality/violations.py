"""List the rows and values that violate data quality rules so they can be fixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import days_inclusive, month_of
from earnspan.operators import constraints
from earnspan.operators.amortize import INVOICE_TERMS, has_slices
from earnspan.operators.rows import with_optimizer_barrier, union_all
from earnspan.quality.rules import (
    ACCEPTED_VALUES,
    MAX_PLAUSIBLE_PERIOD_DAYS,
    MART,
    PARENT_TABLES,
    REQUIRED_COLUMNS,
)
from earnspan.revenue.invoices import END, START, is_dated_outside_period
from earnspan.revenue.mart import MART_KEY
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import PRIMARY_KEY
from earnspan.sources.staging import PARSERS


def find_duplicate_ids(billing: Billing) -> DataFrame:
    """Return the duplicate primary key values in each table."""
    return union_all(
        constraints.find_duplicate_values(billing[table], key).select(
            *_location_columns(table, key), "*"
        )
        for table, key in PRIMARY_KEY.items()
    )


def find_not_null_violations(billing: Billing, mart: DataFrame) -> DataFrame:
    """Return one row per null in a required column, with the table's first column as ``row_id``."""
    violations = []
    for table, required in REQUIRED_COLUMNS.items():
        df = mart if table == MART else billing[table]
        violations.append(
            constraints.find_missing_values(df, required).select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col(df.columns[0]).cast("string").alias("row_id"),
            )
        )
    return union_all(violations)


def find_foreign_key_violations(billing: Billing) -> DataFrame:
    """Return each foreign key with no matching parent, along with its row's primary key."""
    violations = []
    for (table, key), parent in PARENT_TABLES.items():
        child_rows = billing[table].select(
            F.col(PRIMARY_KEY[table]).alias("row_id"), key
        )
        orphans = constraints.find_orphan_rows(child_rows, billing[parent], key)
        violations.append(
            orphans.select(
                *_location_columns(table, key),
                "row_id",
                F.col(key).alias("missing_key"),
            )
        )
    return union_all(violations)


def find_accepted_value_violations(billing: Billing) -> DataFrame:
    """Return categorical values that are not among their column's accepted values."""
    return union_all(
        constraints.find_unaccepted_values(billing[table], column, accepted).select(
            *_location_columns(table, column), "*"
        )
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )


def find_unparseable_values(table: str, raw: DataFrame) -> DataFrame:
    """Return the raw dates and amounts that fail to parse and become null during staging."""
    typed_columns = [name for name in raw.columns if name in PARSERS]
    unparseable = raw.select(
        *[
            F.when(PARSERS[name](F.col(name)).isNull(), F.col(name)).alias(name)
            for name in typed_columns
        ]
    )
    return (
        unparseable.unpivot([], typed_columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(F.lit(table).alias("table_name"), "column_name", "value")
        .agg(F.count("*").alias("n_records"))
    )


def find_misdated_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices whose invoice date falls outside their billing period."""
    dates = with_optimizer_barrier(
        invoices.select("invoice_id", "invoice_date", START, END)
    )
    return dates.filter(is_dated_outside_period())


def find_invalid_periods(
    invoices: DataFrame, max_days: int = MAX_PLAUSIBLE_PERIOD_DAYS
) -> DataFrame:
    """Return invoices whose billing period is missing, empty, reversed or over ``max_days``.

    ``booked`` indicates whether the amount is still included in the mart.
    """
    days = days_inclusive(START, END)
    problem = (
        F.when(days.isNull(), "missing_date")
        .when(days == 0, "zero_days")
        .when(F.col(END) < month_of(START), "reversed_across_months")
        .when(days < 0, "reversed_within_month")
        .when(days > max_days, "too_long")
    )
    return (
        with_optimizer_barrier(invoices.select("invoice_id", *INVOICE_TERMS))
        .select(
            "invoice_id",
            problem.alias("problem"),
            days.alias("billing_days"),
            "amount_usd",
            has_slices().alias("booked"),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_duplicate_cells(mart: DataFrame) -> DataFrame:
    """Return duplicate mart keys with the inflated MRR total that a dashboard would show."""
    return constraints.repeated_keys(mart, MART_KEY, F.sum("mrr_usd").alias("mrr_usd"))


def _location_columns(table: str, column: str) -> tuple[Column, Column]:
    return F.lit(table).alias("table_name"), F.lit(column).alias("column_name")
