"""Streaming jobs for invoice changes, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earnspan.corrections.changes import latest_changes, parse_change_log
from earnspan.corrections.ledger import RevenueLedger
from earnspan.operators.rows import union_all
from earnspan.session import ROCKSDB_STATE_STORE_CONF
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import INVOICE_COLUMNS
from earnspan.sources.tables import Warehouse
from earnspan.streaming.runner import for_each_batch, is_new_batch

INVOICE_STATES = "invoice_states"
RESTATEMENT = "restatement"
CHANGE_ACTIVITY = "change_activity"

_LATE_AFTER_SECONDS = 24 * 60 * 60


def upsert_invoices(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest state of each changed invoice, one row per invoice.

    Each batch rewrites only the buckets containing its invoices. Deleted invoices are retained as
    tombstones so that an older change cannot restore them.
    """
    states_table = warehouse.bucketed(INVOICE_STATES, "invoice_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(states_table, batch_id):
            states_table.upsert(
                parse_change_log(batch_df), latest_changes, batch=batch_id
            )

    return for_each_batch(log, warehouse, "upserts", process_batch)


def invoice_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest state of each invoice processed by `upsert_invoices`."""
    last_change_id = F.col("change_id").alias("last_change_id")
    return (
        warehouse[INVOICE_STATES]
        .read()
        .select(*INVOICE_COLUMNS, last_change_id, "is_deleted")
    )


def track_restatement(
    log: DataFrame, billing: Billing, warehouse: Warehouse
) -> DataStreamWriter:
    """Write the cumulative restatement of monthly revenue after each batch of changes."""
    ledger = RevenueLedger(
        billing, warehouse.section("restatement_ledger"), by_dimension=False
    )
    ledger.open()
    if not warehouse[RESTATEMENT].exists():
        warehouse[RESTATEMENT].replace(ledger.restatement())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(warehouse[RESTATEMENT], batch_id):
            ledger.post(parse_change_log(batch_df))
            warehouse[RESTATEMENT].replace(ledger.restatement(), batch=batch_id)

    return for_each_batch(log, warehouse, "restatement", process_batch)


def monitor_changes(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain change counts, late arrivals (over 24 hours) and maximum delay per day and type.

    Changes can be redelivered at any time, so deduplication state never expires. Unless the session
    configures a state store, this selects RocksDB to keep the state on disk. Deduplication uses an
    aggregation because, unlike ``dropDuplicates``, it combines duplicates before the shuffle. A
    change is new if the first and last batches containing it have the same start timestamp.
    """
    for key, value in ROCKSDB_STATE_STORE_CONF.items():
        log.sparkSession.conf.set(key, log.sparkSession.conf.get(key, value))
    activity_table = warehouse[CHANGE_ACTIVITY]
    deduplicated_df = (
        log.withColumn("batch_start", F.current_timestamp())
        .groupBy("change_id", "change_type", "changed_at", "received_at")
        .agg((F.min("batch_start") == F.max("batch_start")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(activity_table, batch_id):
            previous_counts = [activity_table.read()] if activity_table.exists() else []
            activity_table.replace(
                _aggregate_daily_activity(batch_df.filter("is_new"), *previous_counts),
                batch=batch_id,
            )
        else:
            # This batch is already counted, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(
        deduplicated_df, warehouse, "activity", process_batch
    ).outputMode("update")


def _aggregate_daily_activity(
    changes: DataFrame, *previous_counts: DataFrame
) -> DataFrame:
    """Aggregate deduplicated changes by day and type, merging in any previous counts."""
    delay_seconds = (F.col("received_at") - F.col("changed_at")).cast("decimal(18,6)")
    change_metrics = changes.select(
        F.col("changed_at").cast("date").alias("day"),
        "change_type",
        F.lit(1).alias("n_changes"),
        (delay_seconds > _LATE_AFTER_SECONDS).cast("int").alias("n_late"),
        F.floor(delay_seconds).cast("long").alias("max_delay_seconds"),
    )
    return (
        union_all([change_metrics, *previous_counts])
        .groupBy("day", "change_type")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            F.sum("n_late").alias("n_late"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )
