"""The full build: staging views, then the slices table, then the mart.

A backdated invoice can change any past month, so a build fully refreshes both tables. When the
changed invoices are known, `update_mart` produces the same tables by amortizing only those.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.joins import sparse_lookup_join
from earnspan.revenue.attribution import enrich
from earnspan.revenue.mart import MART_SOURCES, mart_from_slices, compute_monthly_slices
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialized
from earnspan.sources.tables import Table, Warehouse

SLICES = "slices"
MART = "mart"
# Commit metadata key under which a backfill records the first and last month it replaced.
BACKFILLED = "backfilled"

_log = logging.getLogger(__name__)


def store_slices(
    billing: Billing,
    warehouse: Warehouse,
    *,
    resume: bool = False,
    weighted: DataFrame | None = None,
    **notes: Any,
) -> DataFrame:
    """Amortize all invoices into the slices table and return it.

    With ``resume``, committed slices are reused if they were built from the same source files.
    """
    slices_table = warehouse[SLICES]
    source_fingerprint = billing.stamp(MART_SOURCES)
    if (
        resume
        and source_fingerprint is not None
        and slices_table.note("sources") == source_fingerprint
    ):
        _log.info("reusing the finished slices at %s", slices_table.location)
    else:
        slices_table.replace(
            compute_monthly_slices(enrich(billing, weighted)),
            sources=source_fingerprint,
            **notes,
        )
    return slices_table.read()


def build_mart(
    billing: Billing,
    warehouse: Warehouse,
    *,
    resume: bool = False,
    weighted: DataFrame | None = None,
    **notes: Any,
) -> DataFrame:
    """Publish the staging views, write the slices and the mart, and return the stored mart.

    With ``resume``, only the steps that an interrupted build did not finish are run. ``notes`` are
    saved as commit metadata on the slices table. ``weighted`` is passed to `enrich`.
    """
    billing.publish_views(MART_SOURCES)
    slices = store_slices(billing, warehouse, resume=resume, weighted=weighted, **notes)
    return _store_mart(slices, warehouse, resume)


def update_mart(
    billing: Billing, warehouse: Warehouse, changed_ids: DataFrame | None, **notes: Any
) -> DataFrame:
    """Run an incremental `build_mart` that recomputes only the slices of ``changed_ids``.

    The stored slices of all other invoices must already be up to date.
    """
    billing.publish_views(MART_SOURCES)
    if changed_ids is not None:
        with materialized(changed_ids, "changed-ids") as invoice_ids:
            if not invoice_ids.filter(F.isnull("invoice_id")).isEmpty():
                # A null invoice id cannot be joined to its slices, so fall back to a full build.
                return build_mart(billing, warehouse, **notes)
            _replace_invoice_slices(billing, warehouse[SLICES], invoice_ids, notes)
    return _store_mart(warehouse[SLICES].read(), warehouse, resume=True)


def _replace_invoice_slices(
    billing: Billing, slices_table: Table, invoice_ids: DataFrame, notes: dict[str, Any]
) -> None:
    """Replace the invoices' slices in one commit, appending without a rewrite if they had none."""

    def filter_by_ids(df: DataFrame, how: str) -> DataFrame:
        return sparse_lookup_join(
            df, invoice_ids, "invoice_id", how, keyed_like=billing.base.invoices
        )

    existing_slices = slices_table.read()
    with materialized(
        filter_by_ids(billing.invoices, "left_semi"), "changed-invoices"
    ) as invoices:
        new_slices = compute_monthly_slices(
            enrich(billing.replacing(invoices=invoices))
        )
        if filter_by_ids(existing_slices.select("invoice_id"), "left_semi").isEmpty():
            slices_table.append(new_slices, **notes)
        else:
            slices_table.replace(
                new_slices.unionByName(filter_by_ids(existing_slices, "left_anti")),
                **notes,
            )


def _store_mart(slices: DataFrame, warehouse: Warehouse, resume: bool) -> DataFrame:
    mart_table = warehouse[MART]
    slices_version = warehouse[SLICES].last_commit().version
    if mart_table.note("slices_version") != slices_version or not resume:
        mart_table.replace(mart_from_slices(slices), slices_version=slices_version)
    return mart_table.read()
