"""Named queries that run a streaming job over all files in a data folder and return its output.

They write to a scratch warehouse that exists only for the lifetime of the application. For a
resumable run, start the job directly or through its command with a persistent target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnspan.plans.build import MART
from earnspan.sources.billing import Billing
from earnspan.sources.tables import Warehouse
from earnspan.streaming import changes, invoices
from earnspan.streaming.runner import run_available_now, read_stream


def stream_mrr_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mart from an invoice stream, including late-arriving invoices."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    invoice_stream = read_stream(spark, data_dir, "invoices")
    run_available_now(invoices.maintain_mart(invoice_stream, billing, warehouse))
    return warehouse[MART].read()


def stream_invoice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed invoices to the accepted or quarantine table, and count the outcomes."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    invoice_stream = read_stream(spark, data_dir, "invoices")
    run_available_now(invoices.validate_invoices(invoice_stream, billing, warehouse))
    return invoices.validation_summary(warehouse)


def stream_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest invoice files as they arrive, and count valid and invalid lines per file."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        invoices.ingest_files(
            read_stream(spark, data_dir, "invoice_csv_lines"), warehouse
        )
    )
    return invoices.file_summary(warehouse)


def stream_invoice_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed changes and return the latest state of each corrected invoice."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        changes.upsert_invoices(
            read_stream(spark, data_dir, "invoice_changes"), warehouse
        )
    )
    return changes.invoice_states(warehouse)


def stream_mrr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restatement of reported monthly revenue from streamed corrections."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    change_stream = read_stream(spark, data_dir, "invoice_changes")
    run_available_now(changes.track_restatement(change_stream, billing, warehouse))
    return warehouse[changes.RESTATEMENT].read()


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and arrival delays by change type for the correction feed."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        changes.monitor_changes(
            read_stream(spark, data_dir, "invoice_changes"), warehouse
        )
    )
    return warehouse[changes.CHANGE_ACTIVITY].read()
