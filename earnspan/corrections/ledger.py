"""Apply corrections to exact monthly revenue incrementally, without re-amortizing all invoices."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.corrections.changes import CHANGE_ORDER
from earnspan.functions.money import round_to_cents_or_zero
from earnspan.operators.amortize import INVOICE_TERMS, aggregate_by_terms
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import last_per_key
from earnspan.revenue.attribution import DIMENSIONS, Attribution
from earnspan.revenue.totals import update_monthly_totals
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialized
from earnspan.sources.tables import Warehouse


class RevenueLedger:
    """Append-only ledger of invoice postings with exact monthly totals.

    As in bookkeeping, a correction reverses the invoice's existing entries and posts the new
    values; only those rows are amortized. A reversal reuses the country and use case that were
    booked, so the totals stay consistent even if a dimension has changed since.

    Entries are bucketed by invoice, so a batch reads only the buckets of the invoices it changes.
    Postings are committed before totals, and the totals store the last included posting number as
    a high-water mark. If a job is interrupted at any point, the next call applies pending postings.
    """

    def __init__(
        self, billing: Billing, warehouse: Warehouse, *, by_dimension: bool
    ) -> None:
        self._billing = billing
        self._keys = DIMENSIONS if by_dimension else ()
        self._opening = warehouse.bucketed("opening", "invoice_id")
        self._opening_totals = warehouse["opening_totals"]
        self._postings = warehouse.bucketed("postings", "invoice_id")
        self._totals = warehouse["totals"]

    def open(self) -> None:
        """Initialize the opening entries and totals from the original invoices, if missing."""
        if not self._opening.exists():
            self._opening.replace(self._bookings(self._billing.invoices))
        if not self._opening_totals.exists():
            self._opening_totals.replace(
                update_monthly_totals(None, self._opening.read(), self._keys)
            )

    def post(self, batch: DataFrame) -> None:
        """Post a batch from `parse_change_log`, ignoring all but each invoice's latest change."""
        posting_number = self._postings.note("posting", 0) + 1
        with materialized(self._newer_changes(batch), "changes") as changes:
            entries = self._reversals(changes).unionByName(
                self._bookings(changes, *CHANGE_ORDER)
            )
            self._postings.append(
                entries.withColumn("posting", F.lit(posting_number)),
                posting=posting_number,
            )
        pending = self._postings.read().filter(
            F.col("posting") > self._totals.note("posting", 0)
        )
        self._totals.replace(
            update_monthly_totals(self.totals(), pending, self._keys),
            posting=posting_number,
        )

    def totals(self) -> DataFrame:
        """Return the exact monthly totals as of the last completed `post`."""
        return (self._totals if self._totals.exists() else self._opening_totals).read()

    def restatement(self) -> DataFrame:
        """Compare originally reported revenue with current revenue for each month."""
        opening_totals = self._opening_totals.read().withColumnRenamed(
            "earned", "reported"
        )
        reported = round_to_cents_or_zero(F.sum("reported"))
        current = round_to_cents_or_zero(F.sum("earned"))
        return (
            opening_totals.unionByName(self.totals(), allowMissingColumns=True)
            .groupBy("month")
            .agg(
                reported.alias("reported_usd"),
                current.alias("current_usd"),
                (current - reported).alias("delta_usd"),
            )
        )

    def _newer_changes(self, batch: DataFrame) -> DataFrame:
        """Return each invoice's latest change in ``batch`` if newer than all its posted changes."""
        changes = batch.withColumn("is_posted", F.lit(False))
        if self._postings.exists():
            posted = lookup_join(
                self._postings.read_near(batch).select("invoice_id", *CHANGE_ORDER),
                batch.select("invoice_id").distinct(),
                ["invoice_id"],
                "left_semi",
            )
            changes = changes.unionByName(
                posted.withColumn("is_posted", F.lit(True)), allowMissingColumns=True
            )
        latest = last_per_key(changes, ["invoice_id"], [*CHANGE_ORDER, "is_posted"])
        return latest.filter(~F.col("is_posted")).drop("is_posted")

    def _reversals(self, changes: DataFrame) -> DataFrame:
        """Build entries that reverse the current balances of the changed invoices."""
        entries = self._opening.read_near(changes)
        if self._postings.exists():
            entries = entries.unionByName(
                self._postings.read_near(changes).select(*entries.columns)
            )
        change_key = ["invoice_id", *CHANGE_ORDER]
        changed_invoices = changes.select(*change_key)
        affected_entries = lookup_join(
            entries,
            changed_invoices,
            ["invoice_id"],
            "inner",
            keyed_like=self._original,
        )
        balances = aggregate_by_terms(affected_entries, [*change_key, *self._keys])
        return balances.filter(F.col("weight") != 0).withColumn(
            "weight", -F.col("weight")
        )

    def _bookings(self, invoices: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert invoices to weighted entries. Deletes have no period, so they add no revenue."""
        columns = ("invoice_id", *extra_columns, *INVOICE_TERMS)
        if not self._keys:
            return invoices.select(*columns, F.lit(1).cast("long").alias("weight"))
        return self._attribution.apply(invoices, *columns)

    @cached_property
    def _original(self) -> DataFrame:
        """The opening entries. They are immutable, so hot key detection only runs once."""
        return self._opening.read()

    @cached_property
    def _attribution(self) -> Attribution:
        return Attribution.of(self._billing).stored()
