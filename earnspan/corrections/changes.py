"""Parse and apply the invoice change log.

Each change contains the full after-image of the invoice. Changes to an invoice are ordered by
change timestamp, then change id; arrival order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.joins import sparse_lookup_join
from earnspan.operators.ordered import with_running_totals
from earnspan.operators.rows import last_per_key
from earnspan.sources.schemas import INVOICE_COLUMNS
from earnspan.sources.staging import stage

CHANGE_ORDER = ("changed_at", "change_id")


def parse_change_log(change_log: DataFrame) -> DataFrame:
    """Parse the raw change log into typed invoices with ordering columns and ``is_deleted``.

    For deletes, all invoice columns except ``invoice_id`` are null.
    """
    is_deleted = F.col("change_type") == "delete"
    value_columns = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in INVOICE_COLUMNS[1:]
    ]
    return stage(change_log).select(
        "invoice_id", *value_columns, *CHANGE_ORDER, is_deleted.alias("is_deleted")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per invoice from the output of `parse_change_log`."""
    return last_per_key(changes, ["invoice_id"], CHANGE_ORDER)


def apply_invoice_changes(
    invoices: DataFrame, changes: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Merge changes from `parse_change_log` into staged invoices and add ``last_change_id``.

    The latest change upserts or deletes all rows with its invoice id; other rows are unchanged.
    Applying the same changes again is idempotent.
    """
    changed_ids = changes.select("invoice_id").distinct()
    unchanged = sparse_lookup_join(
        invoices, changed_ids, "invoice_id", "left_anti", keyed_like=keyed_like
    )
    upserts = (
        latest_changes(changes)
        .filter(~F.col("is_deleted"))
        .select(*INVOICE_COLUMNS, F.col("change_id").alias("last_change_id"))
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def build_version_history(change_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change.

    Each version is valid from its change timestamp (inclusive) to the next one (exclusive).
    """
    versions = parse_change_log(change_log).select(
        "invoice_id", *CHANGE_ORDER, "is_deleted", *INVOICE_TERMS
    )
    numbered = with_running_totals(
        versions.distinct(), ["invoice_id"], CHANGE_ORDER, {"versions": F.lit(1)}
    )
    return numbered.select(
        "change_id",
        "invoice_id",
        F.col("running_versions").cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        "is_deleted",
        *INVOICE_TERMS,
    )
