"""Filters and projections on staged invoices, shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.rows import with_optimizer_barrier

START, END, AMOUNT_USD = INVOICE_TERMS


def has_valid_period() -> Column:
    """Check that both billing dates are present and the start is on or before the end."""
    return F.col(START) <= F.col(END)


def is_dated_outside_period() -> Column:
    """Check whether the invoice date is before the period start or after the period end.

    A null date alone never makes this true.
    """
    return ~F.col("invoice_date").between(F.col(START), F.col(END))


def select_priced_periods(invoices: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the invoice terms for rows with a non-null amount and valid period."""
    df = with_optimizer_barrier(invoices.select(*columns, *INVOICE_TERMS))
    return df.filter(F.col(AMOUNT_USD).isNotNull() & has_valid_period())


def select_paid_periods(invoices: DataFrame, *columns: str) -> DataFrame:
    """Filter `select_priced_periods` to rows with a positive amount."""
    return select_priced_periods(invoices, *columns).filter(F.col(AMOUNT_USD) > 0)


def select_subscription_charges(invoices: DataFrame, *columns: str) -> DataFrame:
    """Like `select_paid_periods`, but also select ``subscription_id``, which must be non-null."""
    subscription_invoices = invoices.filter(F.col("subscription_id").isNotNull())
    return select_paid_periods(subscription_invoices, "subscription_id", *columns)


def select_positive_amounts(invoices: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and the amount for rows with a positive amount, regardless of period."""
    return with_optimizer_barrier(invoices.select(*columns, AMOUNT_USD)).filter(
        F.col(AMOUNT_USD) > 0
    )
