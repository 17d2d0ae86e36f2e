"""Streaming jobs for new invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earnspan.functions.calendars import month_of
from earnspan.functions.money import round_to_cents
from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.joins import flag_matches
from earnspan.plans.build import MART
from earnspan.plans.ingest import split_lines_by_table, read_stored_lines
from earnspan.quality.screening import ACCEPTED_OUTCOME, validate_incoming_invoices
from earnspan.revenue.attribution import DIMENSIONS, Attribution
from earnspan.revenue.mart import mart_from_totals
from earnspan.revenue.totals import update_monthly_totals
from earnspan.sources.billing import Billing
from earnspan.sources.invoice_lines import validate_lines, rejected_lines
from earnspan.sources.schemas import INVOICE_COLUMNS
from earnspan.sources.scratch import materialized
from earnspan.sources.staging import stage
from earnspan.sources.tables import Warehouse
from earnspan.streaming.runner import append_once, for_each_batch, is_new_batch

ACCEPTED_INVOICES = "accepted_invoices"
REJECTED_INVOICES = "rejected_invoices"
FILE_HEADERS = "file_headers"
HELD_LINES = "held_lines"


def maintain_mart(
    invoices: DataFrame, billing: Billing, warehouse: Warehouse
) -> DataStreamWriter:
    """Add each batch of raw invoices to the stored exact totals and refresh the mart from them."""
    totals_table = warehouse["mart_totals"]
    attribution = Attribution.of(billing).stored()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(totals_table, batch_id):
            attributed_df = attribution.apply(stage(batch_df), *INVOICE_TERMS)
            previous_totals = totals_table.read() if totals_table.exists() else None
            totals_table.replace(
                update_monthly_totals(previous_totals, attributed_df, DIMENSIONS),
                batch=batch_id,
            )
        warehouse[MART].replace(mart_from_totals(totals_table.read()))

    return for_each_batch(invoices, warehouse, "mart", process_batch)


def validate_invoices(
    invoices: DataFrame, billing: Billing, warehouse: Warehouse
) -> DataStreamWriter:
    """Append parsed valid invoices, and quarantine the rest in raw form with their outcome."""
    is_accepted = F.col("outcome") == ACCEPTED_OUTCOME

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            validate_incoming_invoices(batch_df, billing), "arrivals"
        ) as validated_df:
            accepted_df = validated_df.filter(is_accepted).select(*INVOICE_COLUMNS)
            rejected_df = validated_df.filter(~is_accepted).select("raw.*", "outcome")
            outputs = {ACCEPTED_INVOICES: accepted_df, REJECTED_INVOICES: rejected_df}
            append_once(warehouse, outputs, batch_id)

    return for_each_batch(invoices, warehouse, "validation", process_batch)


def validation_summary(warehouse: Warehouse) -> DataFrame:
    """Return row counts and amounts from `validate_invoices` by invoice month and outcome."""
    accepted_df = (
        warehouse[ACCEPTED_INVOICES]
        .read()
        .withColumn("outcome", F.lit(ACCEPTED_OUTCOME))
    )
    return (
        accepted_df.unionByName(stage(warehouse[REJECTED_INVOICES].read()))
        .groupBy(month_of("invoice_date").alias("month"), "outcome")
        .agg(
            F.count("*").alias("n_rows"),
            round_to_cents(F.sum("amount_usd")).alias("amount_usd"),
        )
    )


def ingest_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Parse and append valid lines from incoming invoice files, and quarantine the rest.

    Validation depends on the file's header, which may arrive in a different batch. Headers are
    therefore persisted, and lines are buffered as ``bad_header`` until their header arrives.
    """
    headers_table = warehouse.bucketed(FILE_HEADERS, "file_name")
    pending_table = warehouse[HELD_LINES]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(pending_table, batch_id):
            return
        if is_new_batch(headers_table, batch_id):
            headers_table.append(batch_df.filter("line_no = 1"), batch=batch_id)
        records = batch_df.filter("line_no > 1")
        if pending_table.exists():
            records = records.unionByName(pending_table.read().drop("status"))
        headers = headers_table.read_near(records).distinct()
        validated_df = validate_lines(records, headers)
        flagged_df = flag_matches(
            validated_df, headers, "file_name", "is_settled", keyed_like=records
        )
        with materialized(flagged_df, "lines") as flagged_df:
            append_once(
                warehouse,
                split_lines_by_table(flagged_df.filter("is_settled")),
                batch_id,
            )
            pending_table.replace(
                rejected_lines(flagged_df.filter("NOT is_settled")), batch=batch_id
            )

    return for_each_batch(lines, warehouse, "files", process_batch)


def file_summary(warehouse: Warehouse) -> DataFrame:
    """Return line counts and amounts from `ingest_files` by file and status."""
    return (
        read_stored_lines(warehouse)
        .unionByName(warehouse[HELD_LINES].read(), allowMissingColumns=True)
        .groupBy("file_name", "status")
        .agg(
            F.count("*").alias("n_lines"),
            round_to_cents(F.sum("amount_usd")).alias("amount_usd"),
        )
    )
