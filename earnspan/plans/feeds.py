"""The single source of truth for invoices across all jobs on a warehouse.

Invoices come from three feeds: the export in the data folder, delivered files, and the change log.
The warehouse persists what it ingests from the last two, so any job can merge all three,
regardless of which job ingested them or in what order. A delivered invoice is included unless its
id is already in the export, and the latest change for an id overrides both.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from earnspan.corrections.changes import apply_invoice_changes, latest_changes
from earnspan.operators.joins import sparse_lookup_join
from earnspan.operators.rows import first_per_key, union_all
from earnspan.sources.billing import Billing
from earnspan.sources.invoice_lines import LINE_KEY
from earnspan.sources.schemas import INVOICE_COLUMNS
from earnspan.sources.tables import Warehouse

INVOICES = "invoices"
DELIVERED = "delivered_invoices"
CHANGES = "deciding_changes"


def record_changes(changes: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest change per invoice from `parse_change_log` output, including deletes."""
    warehouse.bucketed(CHANGES, "invoice_id").upsert(changes, latest_changes)


def get_current_billing(billing: Billing, warehouse: Warehouse) -> Billing:
    """Return the billing tables with ingested deliveries and changes applied. Writes nothing."""
    versions = get_feed_versions(billing, warehouse)
    if not versions[DELIVERED] and not versions[CHANGES]:
        return billing
    if _is_up_to_date(warehouse, versions):
        return billing.replacing(invoices=warehouse[INVOICES].read())
    invoices = billing.invoices
    if versions[DELIVERED]:
        new_invoices = select_new_invoices(warehouse[DELIVERED].read(), invoices)
        invoices = invoices.unionByName(new_invoices.select(*INVOICE_COLUMNS))
    if versions[CHANGES]:
        invoices = apply_invoice_changes(
            invoices, warehouse[CHANGES].read(), billing.base.invoices
        )
    return billing.replacing(invoices=invoices)


def store_invoices(billing: Billing, warehouse: Warehouse) -> None:
    """Write the invoices from `get_current_billing`, unless the table is already up to date."""
    versions = get_feed_versions(billing, warehouse)
    if not _is_up_to_date(warehouse, versions):
        warehouse[INVOICES].replace(
            get_current_billing(billing, warehouse).invoices, **versions
        )


def get_feed_versions(billing: Billing, warehouse: Warehouse) -> dict[str, Any]:
    """Return the current version of each feed, for change detection."""
    versions = {name: warehouse[name].version() for name in (DELIVERED, CHANGES)}
    return {"export": billing.stamp(["invoices"]), **versions}


def get_changed_ids_since(
    previous_versions: dict[str, Any], warehouse: Warehouse
) -> DataFrame | None:
    """Return each ``invoice_id`` that newer deliveries or changes may have affected.

    ``previous_versions`` is an earlier result of `get_feed_versions`. Returns ``None`` if nothing
    has been ingested from either feed since then.
    """
    changed_id_dfs = [
        warehouse[name].read_written_after(previous_versions[name]).select("invoice_id")
        for name in (DELIVERED, CHANGES)
        if warehouse[name].version() != previous_versions[name]
    ]
    return union_all(changed_id_dfs).distinct() if changed_id_dfs else None


def select_new_invoices(delivered: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first line for each delivered invoice id that is not in ``existing``.

    The existing table is first semi-joined to the delivered ids, so a small delivery costs a
    single-column scan and no shuffle of that table.
    """
    delivered_ids = delivered.select("invoice_id").distinct()
    matched_ids = sparse_lookup_join(
        existing.select("invoice_id"), delivered_ids, "invoice_id", "left_semi"
    )
    return first_per_key(delivered, ["invoice_id"], LINE_KEY).join(
        matched_ids.distinct(), "invoice_id", "left_anti"
    )


def _is_up_to_date(warehouse: Warehouse, versions: dict[str, Any]) -> bool:
    commit = warehouse[INVOICES].last_commit()
    return commit is not None and commit.notes == versions
