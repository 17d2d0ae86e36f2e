"""Attribute invoices to their customer's country and their school's use case.

Invoices with a null or unmatched join key keep their revenue and get a null dimension. Duplicate
keys in a dimension table fan out the invoice. The uniqueness checks report those duplicates, and
picking a single row here would hide the problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import days_inclusive
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import repeat_rows
from earnspan.operators.skew import has_hot_key, has_small_input
from earnspan.revenue.invoices import AMOUNT_USD, END, START
from earnspan.session import SHUFFLED_HASH_JOIN_CONF, session_settings, run_concurrently
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import PRIMARY_KEY
from earnspan.sources.scratch import materialize, materialized

DIMENSIONS = ("use_case", "country")

_ID_AND_TERMS = ("invoice_id", AMOUNT_USD, START, END)


@dataclass(frozen=True)
class Attribution:
    """Lookup tables that map subscriptions to use cases and customers to countries.

    Both are pre-aggregated with row counts, so a key duplicated on both sides of a join multiplies
    a weight instead of producing a row per pair. Schools are joined to subscriptions first to
    avoid an extra shuffle of the invoices.
    """

    use_cases: DataFrame
    countries: DataFrame

    @classmethod
    def of(cls, billing: Billing) -> Attribution:
        countries = deduplicate_with_count(
            billing.customers, "customer_id", "country", name="n_customers"
        )
        return cls(get_subscription_use_cases(billing), countries)

    def stored(self) -> Attribution:
        """Materialize the lookup tables to scratch storage for reuse across batches."""
        write_tasks = [
            partial(materialize, df, name) for name, df in vars(self).items()
        ]
        return Attribution(*run_concurrently(self.countries.sparkSession, write_tasks))

    def apply(
        self, invoices: DataFrame, *columns: str, keyed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join invoices to the lookups and return ``columns``, the dimensions and a ``weight``.

        The weight is the number of dimension row combinations that give the invoice these values.
        """
        joined = invoices.select(*columns, "customer_id", "subscription_id")
        sample_source = invoices if keyed_like is None else keyed_like
        for lookup, join_key in (self.use_cases, "subscription_id"), (
            self.countries,
            "customer_id",
        ):
            joined = lookup_join(
                joined, lookup, [join_key], keyed_like=sample_source
            ).drop(join_key)
        weight = join_multiplicity("n_subscriptions") * join_multiplicity("n_customers")
        return joined.select(*columns, *DIMENSIONS, weight.alias("weight"))


def attributed(billing: Billing, *columns: str) -> DataFrame:
    """Run `Attribution.apply` on all invoices."""
    return Attribution.of(billing).apply(
        billing.invoices, *columns, keyed_like=billing.base.invoices
    )


@contextmanager
def attributed_once(billing: Billing) -> Iterator[DataFrame]:
    """Materialize the `attributed` invoice IDs and terms for reuse within a ``with`` block."""
    with (
        session_settings(billing.spark, SHUFFLED_HASH_JOIN_CONF),
        materialized(
            attributed(billing, *_ID_AND_TERMS), "attributed"
        ) as attributed_invoices,
    ):
        yield attributed_invoices


def enrich(billing: Billing, attributed_invoices: DataFrame | None = None) -> DataFrame:
    """Return one row per invoice and combination of dimension matches, with ``billing_days``.

    Pass the output of `attributed_once` as ``attributed_invoices`` to avoid recomputing it.
    """
    if attributed_invoices is None:
        attributed_invoices = attributed(billing, *_ID_AND_TERMS)
    return repeat_rows(
        attributed_invoices, "weight", spread=_has_high_fan_out(billing.base)
    ).select(
        *_ID_AND_TERMS,
        days_inclusive(START, END).alias("billing_days"),
        "country",
        "use_case",
    )


def get_subscription_use_cases(billing: Billing) -> DataFrame:
    """Count the joined rows per ``subscription_id`` and ``use_case`` as ``n_subscriptions``."""
    return (
        lookup_join(
            billing.subscriptions.select("subscription_id", "school_id"),
            deduplicate_with_count(
                billing.schools, "school_id", "use_case", name="n_schools"
            ),
            ["school_id"],
            keyed_like=billing.base.subscriptions,
        )
        .groupBy("subscription_id", "use_case")
        .agg(F.sum(join_multiplicity("n_schools")).alias("n_subscriptions"))
    )


def get_school_use_cases(schools: DataFrame) -> DataFrame:
    """Return the minimum ``use_case`` per ``school_id``, for labeling rather than aggregation."""
    return schools.groupBy("school_id").agg(F.min("use_case").alias("use_case"))


def deduplicate_with_count(dimension: DataFrame, *columns: str, name: str) -> DataFrame:
    """Deduplicate a dimension table on ``columns``, adding each group's row count as ``name``."""
    return dimension.groupBy(*columns).agg(F.count("*").alias(name))


def join_multiplicity(name: str) -> Column:
    """Return the `deduplicate_with_count` row count after a left join, or 1 if unmatched."""
    return F.coalesce(name, F.lit(1))


def _has_high_fan_out(billing: Billing) -> bool:
    """Check whether fan-out from a heavily duplicated dimension key would overload a task."""
    return not has_small_input(billing.invoices) and any(
        has_hot_key(billing[table], PRIMARY_KEY[table])
        for table in ("subscriptions", "schools", "customers")
    )
