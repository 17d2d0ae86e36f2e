"""CSV ingestion: full exports of the five tables, and incremental deliveries of new invoices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import round_to_cents_or_zero
from earnspan.plans.feeds import CHANGES, DELIVERED, INVOICES, select_new_invoices
from earnspan.session import run_concurrently
from earnspan.sources.csv_files import read_csv
from earnspan.sources.invoice_lines import (
    OK,
    get_accepted_lines,
    validate_lines,
    rejected_lines,
)
from earnspan.sources.schemas import BILLING_TABLES
from earnspan.sources.scratch import materialize, materialized
from earnspan.sources.tables import Warehouse

PARSED_LINES = "parsed_lines"
REJECTED_LINES = "rejected_lines"


def load_csv_exports(csv_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the five exports as string columns into ``sources/<table>`` and return those tables.

    If any file lacks its header or has a wrong field count, the load fails and no table changes.
    """
    spark = warehouse.spark
    sources = warehouse.section("sources")
    read_tasks = [partial(read_csv, spark, csv_dir, table) for table in BILLING_TABLES]
    sources.replace_all(
        dict(zip(BILLING_TABLES, run_concurrently(spark, read_tasks), strict=True))
    )
    return {table: sources[table].read() for table in BILLING_TABLES}


def parse_delivery(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the parsed valid lines and raw rejected lines; return every line with its status."""
    with materialized(validate_lines(lines), "lines") as validated_lines:
        warehouse.replace_all(split_lines_by_table(validated_lines))
    return read_stored_lines(warehouse)


def split_lines_by_table(validated_lines: DataFrame) -> dict[str, DataFrame]:
    """Split validated lines into accepted and rejected, keyed by target table name."""
    return {
        PARSED_LINES: get_accepted_lines(validated_lines),
        REJECTED_LINES: rejected_lines(validated_lines),
    }


def read_stored_lines(warehouse: Warehouse) -> DataFrame:
    """Union the stored parsed and rejected lines; rejected lines have null invoice columns."""
    parsed = warehouse[PARSED_LINES].read().withColumn("status", F.lit(OK))
    rejected = warehouse[REJECTED_LINES].read().drop("line")
    return rejected.unionByName(parsed, allowMissingColumns=True)


def append_delivery(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the delivered invoices that are not stored yet, and return a load summary per file.

    Keeps the first line per id, by file name and line number, and never updates existing rows.
    Lines that are invalid or lack an id are quarantined. Ids are checked against the stored tables,
    so repeated or restarted loads are idempotent and never reinsert a deleted invoice.
    """
    is_missing_id = (F.col("status") == OK) & F.col("invoice_id").isNull()
    status = F.when(is_missing_id, "missing_id").otherwise(F.col("status"))
    validated_lines = materialize(
        validate_lines(lines).withColumn("status", status), "lines"
    )

    quarantine = warehouse.section("quarantine")["deliveries"]
    rejected = rejected_lines(validated_lines)
    quarantine.append(
        rejected.subtract(quarantine.read()) if quarantine.exists() else rejected
    )

    existing_invoices = warehouse[INVOICES].read()
    notes = warehouse[INVOICES].last_commit().notes
    known_ids = existing_invoices.select("invoice_id")
    if warehouse[CHANGES].exists():
        known_ids = known_ids.union(warehouse[CHANGES].read().select("invoice_id"))
    new_invoices = materialize(
        select_new_invoices(get_accepted_lines(validated_lines), known_ids),
        "new-invoices",
    )
    warehouse[DELIVERED].append(new_invoices)
    # After an interrupted load this version lags, which triggers a table rebuild from the feeds.
    notes[DELIVERED] = notes.get(DELIVERED, 0) + 1
    warehouse[INVOICES].append(new_invoices.to(existing_invoices.schema), **notes)
    return _summarize_file_loads(lines, validated_lines, new_invoices)


def _summarize_file_loads(
    lines: DataFrame, validated_lines: DataFrame, new_invoices: DataFrame
) -> DataFrame:
    combined = lines.select("file_name")
    for df in (
        validated_lines.select("file_name", (F.col("status") == OK).alias("is_valid")),
        new_invoices.select("file_name", F.lit(True).alias("is_new"), "amount_usd"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("file_name").agg(
        F.count_if(~F.col("is_valid")).alias("n_rejected"),
        (F.count_if("is_valid") - F.count("is_new")).alias("n_known"),
        F.count("is_new").alias("n_inserted"),
        round_to_cents_or_zero(F.sum("amount_usd")).alias("inserted_usd"),
    )
