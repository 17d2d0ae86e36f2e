"""Trace revenue with a null country or use case back to the source rows that caused it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import round_to_cents
from earnspan.operators.amortize import (
    INVOICE_TERMS,
    compute_monthly_totals,
    aggregate_by_terms,
)
from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import deduplicate_with_count, join_multiplicity
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import PRIMARY_KEY

_FAULT_FIELDS = ("dimension", "table_name", "column_name", "cause", "row_id")


def revenue_by_fault(billing: Billing) -> DataFrame:
    """Aggregate unattributed revenue and slice counts by the source row responsible.

    A fault is the first failure on the join path from an invoice to a dimension: a ``missing``
    value or an ``unmatched`` foreign key. A slice may be counted under both dimensions.
    """
    customers = deduplicate_with_count(
        billing.customers, "customer_id", "country", name="n_customers"
    )
    schools = deduplicate_with_count(
        billing.schools, "school_id", "use_case", name="n_schools"
    )
    school_lookup_fault = F.coalesce(
        _foreign_key_fault("use_case", "subscriptions", "school_id", "n_schools"),
        _missing_value_fault("use_case", "schools", "use_case"),
    )
    subscriptions = (
        lookup_join(
            billing.subscriptions,
            schools,
            ["school_id"],
            keyed_like=billing.base.subscriptions,
        )
        .groupBy("subscription_id", school_lookup_fault.alias("further_fault"))
        .agg(F.sum(join_multiplicity("n_schools")).alias("n_subscriptions"))
    )
    joined = billing.invoices
    for lookup, join_key in (
        (subscriptions, "subscription_id"),
        (customers, "customer_id"),
    ):
        joined = lookup_join(
            joined, lookup, [join_key], keyed_like=billing.base.invoices
        )

    country_fault = F.coalesce(
        _foreign_key_fault("country", "invoices", "customer_id", "n_customers"),
        _missing_value_fault("country", "customers", "country"),
    )
    use_case_fault = F.coalesce(
        _foreign_key_fault(
            "use_case", "invoices", "subscription_id", "n_subscriptions"
        ),
        "further_fault",
    )
    weight = (
        join_multiplicity("n_subscriptions") * join_multiplicity("n_customers")
    ).alias("weight")
    faults = F.inline(F.array_compact(F.array(country_fault, use_case_fault)))
    terms = aggregate_by_terms(
        joined.select(*INVOICE_TERMS, weight, faults), _FAULT_FIELDS
    )
    return (
        compute_monthly_totals(terms, _FAULT_FIELDS)
        .groupBy(*_FAULT_FIELDS)
        .agg(
            F.sum("n_slices").alias("n_slices"),
            round_to_cents(F.sum("earned")).alias("mrr_usd"),
        )
    )


def _foreign_key_fault(
    dimension: str, table: str, key: str, parent_count_column: str
) -> Column:
    unmatched = F.when(
        F.isnull(parent_count_column),
        _build_fault_struct(dimension, table, key, "unmatched"),
    )
    return F.coalesce(_missing_value_fault(dimension, table, key), unmatched)


def _missing_value_fault(dimension: str, table: str, column: str) -> Column:
    return F.when(
        F.isnull(column), _build_fault_struct(dimension, table, column, "missing")
    )


def _build_fault_struct(dimension: str, table: str, column: str, cause: str) -> Column:
    values = [*map(F.lit, (dimension, table, column, cause)), F.col(PRIMARY_KEY[table])]
    return F.struct(
        *[value.alias(name) for name, value in zip(_FAULT_FIELDS, values, strict=True)]
    )
