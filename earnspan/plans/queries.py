"""Named queries that run a batch job on a data directory and return its stored output.

They write to a scratch warehouse that lasts for the lifetime of the application. To keep the
tables, call the job directly or run its command with your own target.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.functions.calendars import date_literal
from earnspan.plans import build, checked, feeds, ingest, publish, restate
from earnspan.revenue.mart import sort_for_report, with_slice_counts
from earnspan.sources.billing import Billing, read_source
from earnspan.sources.tables import Warehouse


def mrr_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the MRR mart by month, use case and country."""
    mart = build.build_mart(
        Billing.from_folder(spark, data_dir), Warehouse.scratch(spark)
    )
    return sort_for_report(mart)


def amortize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize invoices and credit notes into monthly revenue slices and store them."""
    return build.store_slices(
        Billing.from_folder(spark, data_dir), Warehouse.scratch(spark)
    )


def resume_stopped_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after writing the slices, resume it, and return monthly row counts and MRR."""
    warehouse = Warehouse.scratch(spark)
    build.store_slices(Billing.from_folder(spark, data_dir), warehouse)
    mart = build.build_mart(
        Billing.from_folder(spark, data_dir), warehouse, resume=True
    )
    slice_counts = (
        warehouse[build.SLICES]
        .read()
        .groupBy("month")
        .agg(F.count("*").alias("n_slices"))
    )
    mart_totals = mart.groupBy("month").agg(
        F.count("*").alias("n_cells"), F.sum("mrr_usd").alias("mrr_usd")
    )
    return slice_counts.join(mart_totals, "month", "right")


def quarantine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from rows that pass the source checks and quarantine invalid rows."""
    billing = Billing.from_folder(spark, data_dir)
    return checked.build_from_valid_rows(billing, Warehouse.scratch(spark))


def parse_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered invoice files, storing valid lines and quarantining invalid ones."""
    lines = read_source(spark, data_dir, "invoice_csv_lines")
    return ingest.parse_delivery(lines, Warehouse.scratch(spark))


def append_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered invoices, skipping duplicates, and return line counts by outcome."""
    warehouse = Warehouse.scratch(spark)
    feeds.store_invoices(Billing.from_folder(spark, data_dir), warehouse)
    return ingest.append_delivery(
        read_source(spark, data_dir, "invoice_csv_lines"), warehouse
    )


def merge_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log of credit notes, corrections and voids into the stored invoices."""
    warehouse = Warehouse.scratch(spark)
    feeds.store_invoices(Billing.from_folder(spark, data_dir), warehouse)
    return restate.merge_changes(_read_change_log(spark, data_dir), warehouse)


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the audit trail of invoice versions, each with its validity interval."""
    return restate.store_history(
        _read_change_log(spark, data_dir), Warehouse.scratch(spark)
    )


def full_refresh_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, rebuild it from corrected invoices, and return the restated cells."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build.build_mart(billing, warehouse)
    corrected = restate.with_corrections(billing, _read_change_log(spark, data_dir))
    return restate.refresh_in_full(corrected, warehouse)


def backfill_mart_months(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 7, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Store the mart, then backfill only the open months from corrected invoices."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build.build_mart(billing, warehouse)
    corrected = restate.with_corrections(billing, _read_change_log(spark, data_dir))
    return restate.backfill_months(corrected, warehouse, first_month, last_month)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mart, then refresh it incrementally from monthly batches of corrections."""
    billing = Billing.from_folder(spark, data_dir)
    log = _read_change_log(spark, data_dir)
    return restate.refresh_incrementally(billing, log, Warehouse.scratch(spark))


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an initial and a corrected build, then read the result from the catalog."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for sources in (
        billing,
        restate.with_corrections(billing, _read_change_log(spark, data_dir)),
    ):
        build.build_mart(sources, warehouse)
        publish.publish_tables(warehouse)
    table_names = publish.PUBLISHED_NAMES
    return with_slice_counts(
        spark.table(table_names[build.MART]), spark.table(table_names[build.SLICES])
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, file_arrival_date: date = date(2026, 2, 1)
) -> DataFrame:
    """Refresh one warehouse with early changes, then invoice files, then later changes."""
    billing = Billing.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    log = _read_change_log(spark, data_dir)
    lines = read_source(spark, data_dir, "invoice_csv_lines")
    is_early = F.col("received_at") < date_literal(file_arrival_date)
    restate.apply_delivery(billing, warehouse)
    restate.apply_delivery(billing, warehouse, log=log.filter(is_early))
    restate.apply_delivery(billing, warehouse, lines=lines)
    mart = restate.apply_delivery(billing, warehouse, log=log.filter(~is_early))
    return with_slice_counts(mart, warehouse[build.SLICES].read())


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "invoice_changes")
