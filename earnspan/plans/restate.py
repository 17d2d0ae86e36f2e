"""Apply corrections to stored tables by full refresh, backfill or incremental refresh."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.corrections.changes import (
    apply_invoice_changes,
    parse_change_log,
    build_version_history,
)
from earnspan.corrections.ledger import RevenueLedger
from earnspan.functions.calendars import date_literal, month_of
from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.rows import with_optimizer_barrier
from earnspan.plans import feeds
from earnspan.plans.build import BACKFILLED, MART, SLICES, update_mart, build_mart
from earnspan.plans.feeds import CHANGES, DELIVERED, INVOICES
from earnspan.plans.ingest import append_delivery
from earnspan.revenue.attribution import enrich
from earnspan.revenue.invoices import END, START
from earnspan.revenue.mart import (
    MART_SOURCES,
    compute_mart,
    mart_from_slices,
    mart_from_totals,
    compute_monthly_slices,
)
from earnspan.revenue.trends import restated_cells
from earnspan.session import run_concurrently
from earnspan.sources.billing import Billing
from earnspan.sources.tables import Warehouse

_log = logging.getLogger(__name__)


def with_corrections(billing: Billing, log: DataFrame) -> Billing:
    """Return the billing tables with the raw change log applied to the invoices."""
    return billing.replacing(
        invoices=apply_invoice_changes(billing.invoices, parse_change_log(log))
    )


def merge_changes(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge any subset of the change log into the stored invoices in one commit and return them.

    The latest change per invoice is persisted, so an older change that arrives late has no effect.
    """
    feeds.record_changes(parse_change_log(log), warehouse)
    invoices = warehouse[INVOICES]
    latest_changes = warehouse[CHANGES]
    metadata = invoices.last_commit().notes | {CHANGES: latest_changes.version()}
    invoices.replace(
        apply_invoice_changes(invoices.read(), latest_changes.read()), **metadata
    )
    return invoices.read()


def apply_delivery(
    billing: Billing,
    warehouse: Warehouse,
    *,
    lines: DataFrame | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Apply invoice files, changes or both to the invoices, slices and mart, and return the mart.

    Deliveries can be applied in any order, and replaying or restarting one is idempotent.

    The slices' commit metadata records their source and feed versions, so only invoices ingested or
    changed since then are amortized. A full rebuild runs if a source table may have changed or
    another job has written the slices.
    """
    feeds.store_invoices(billing, warehouse)
    if lines is not None:
        append_delivery(lines, warehouse)
    if log is not None:
        merge_changes(log, warehouse)
    current_billing = feeds.get_current_billing(billing, warehouse)
    slices = warehouse[SLICES]
    metadata = {
        "basis": billing.stamp(MART_SOURCES),
        "feeds": feeds.get_feed_versions(billing, warehouse),
    }
    sources_match = (
        metadata["basis"] is not None and slices.note("basis") == metadata["basis"]
    )
    previous_versions = slices.note("feeds")
    if sources_match and all(
        previous_versions[name] <= metadata["feeds"][name]
        for name in (DELIVERED, CHANGES)
    ):
        return update_mart(
            current_billing,
            warehouse,
            feeds.get_changed_ids_since(previous_versions, warehouse),
            **metadata,
        )
    return build_mart(current_billing, warehouse, **metadata)


def store_history(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the audit trail of invoice versions and return it."""
    history = warehouse["invoice_history"]
    history.replace(build_version_history(log))
    return history.read()


def refresh_in_full(billing: Billing, warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored slices and mart, and return the mart cells that changed."""
    previous_mart = warehouse[MART].read()
    return restated_cells(previous_mart, build_mart(billing, warehouse))


def backfill_months(
    billing: Billing, warehouse: Warehouse, first_month: date, last_month: date
) -> DataFrame:
    """Rebuild ``first_month`` through ``last_month``, inclusive, and return the stored mart.

    Both dates are truncated to the month. Only invoices that overlap the range are joined and
    amortized, each over its full billing period. Files for other months are neither read nor
    rewritten. The slices table is also updated if it exists.
    """
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    if first_month > last_month:
        raise ValueError(
            f"the first month, {first_month}, lies after the last, {last_month}"
        )
    in_range = f"month BETWEEN DATE '{first_month}' AND DATE '{last_month}'"
    invoices = billing.invoices.select(
        "invoice_id", "customer_id", "subscription_id", *INVOICE_TERMS
    )
    overlaps_range = (month_of(START) <= date_literal(last_month)) & (
        F.col(END) >= date_literal(first_month)
    )
    filtered_billing = billing.replacing(
        invoices=with_optimizer_barrier(invoices).filter(overlaps_range)
    )

    slices = warehouse[SLICES]
    metadata = {BACKFILLED: [first_month.isoformat(), last_month.isoformat()]}
    if slices.exists():
        rebuilt_slices = slices.replace_where(
            in_range, compute_monthly_slices(enrich(filtered_billing)), **metadata
        )
        mart_rows = mart_from_slices(rebuilt_slices)
    else:
        mart_rows = compute_mart(filtered_billing)
    warehouse[MART].replace_where(in_range, mart_rows, **metadata)
    return warehouse[MART].read()


def refresh_incrementally(
    billing: Billing, log: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Incrementally refresh the stored mart from the change log and return it.

    The first call posts all current invoices to a ledger. After that only changed invoices are
    amortized, in one batch per month of receipt. The mart's commit metadata records a checksum for
    each applied batch, so a restart skips it unless more changes have since arrived for that month.

    The metadata also records the mart's source versions. A new ledger is opened if a source table
    has been redelivered, files have been appended, or another job has written the mart.
    """
    mart = warehouse[MART]
    latest_changes = warehouse[CHANGES]
    source_versions = [billing.stamp(MART_SOURCES), warehouse[DELIVERED].version()]
    sources_match = mart.note("basis") == source_versions
    initial_metadata = {
        "basis": source_versions,
        "ledger": f"mart_ledger/{uuid4().hex}",
        "batches": {},
        CHANGES: None,
    }
    metadata = mart.last_commit().notes if sources_match else initial_metadata
    ledger_billing = (
        billing if sources_match else feeds.get_current_billing(billing, warehouse)
    )
    ledger = RevenueLedger(
        ledger_billing, warehouse.section(metadata["ledger"]), by_dimension=True
    )
    ledger.open()

    def write_mart() -> None:
        metadata[CHANGES] = latest_changes.version()
        mart.replace(mart_from_totals(ledger.totals()), **metadata)

    # First apply any changes that other jobs have ingested since the mart was written.
    if latest_changes.exists() and metadata[CHANGES] != latest_changes.version():
        ledger.post(latest_changes.read())
    if not sources_match:
        write_mart()

    received_at = F.col("received_at")
    checksum_expr = F.sum(F.xxhash64("change_id").cast("decimal(38,0)")).cast("string")
    batches = log.groupBy(month_of(received_at.cast("date"))).agg(checksum_expr)
    for month, checksum in sorted(batches.collect()):
        if metadata["batches"].get(month.isoformat()) != checksum:
            _log.info("applying the changes received in %s", f"{month:%Y-%m}")
            month_start = date_literal(month)
            in_month = (received_at >= month_start) & (
                received_at < F.add_months(month_start, 1)
            )
            changes = parse_change_log(log.filter(in_month))
            record_changes = partial(feeds.record_changes, changes, warehouse)
            run_concurrently(
                warehouse.spark, [partial(ledger.post, changes), record_changes]
            )
            metadata["batches"][month.isoformat()] = checksum
            write_mart()
    if metadata[CHANGES] != latest_changes.version():
        write_mart()
    return mart.read()
