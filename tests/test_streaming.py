"""Test that streams match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from earnspan.plans.build import MART
from earnspan.plans.ingest import REJECTED_LINES
from earnspan.sources.billing import Billing
from earnspan.streaming import changes, invoices, sql
from earnspan.streaming.runner import run_available_now, is_new_batch, read_stream
from tests.support import (
    VALID_PARENT_TABLES,
    make_arrow_table,
    assert_same_rows,
    invoice,
    rows_of,
    run_sql,
    crash_after_commit,
    crash_before_commit,
    write_sources,
)


class StreamingJobCase(NamedTuple):
    feed: str
    writer: Callable
    last_written: str
    result: Callable
    expected: str


JOBS = {
    "mart": StreamingJobCase(
        "invoices",
        invoices.maintain_mart,
        MART,
        lambda warehouse: warehouse[MART].read(),
        sql.STREAM_MRR_MART,
    ),
    "validation": StreamingJobCase(
        "invoices",
        invoices.validate_invoices,
        invoices.REJECTED_INVOICES,
        invoices.validation_summary,
        sql.STREAM_INVOICE_VALIDATION,
    ),
    "files": StreamingJobCase(
        "invoice_csv_lines",
        lambda lines_df, _, warehouse: invoices.ingest_files(lines_df, warehouse),
        REJECTED_LINES,
        invoices.file_summary,
        sql.STREAM_INVOICE_FILES,
    ),
    "upserts": StreamingJobCase(
        "invoice_changes",
        lambda changes_df, _, warehouse: changes.upsert_invoices(changes_df, warehouse),
        changes.INVOICE_STATES,
        changes.invoice_states,
        sql.STREAM_INVOICE_UPSERTS,
    ),
    "restatement": StreamingJobCase(
        "invoice_changes",
        changes.track_restatement,
        changes.RESTATEMENT,
        lambda warehouse: warehouse[changes.RESTATEMENT].read(),
        sql.STREAM_MRR_RESTATEMENT,
    ),
    "activity": StreamingJobCase(
        "invoice_changes",
        lambda changes_df, _, warehouse: changes.monitor_changes(changes_df, warehouse),
        changes.CHANGE_ACTIVITY,
        lambda warehouse: warehouse[changes.CHANGE_ACTIVITY].read(),
        sql.STREAM_CHANGE_ACTIVITY,
    ),
}


def deliveries(records: list[dict], num_batches: int) -> list[list[dict]]:
    """Split records into random batches so a file's header can arrive before or after its lines."""
    batches = [[] for _ in range(num_batches)]
    for index, record in enumerate(records):
        Random(index).choice(batches).append(record)
    return batches


def write_landing_file(data_dir: Path, table: str, records: list[dict]) -> None:
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_stream_matches_batch_after_restart(
    spark, messy, messy_dir, tmp_path, warehouse, job
):
    def run_stream() -> None:
        stream_df = read_stream(spark, str(tmp_path), job.feed, files_per_batch=1)
        run_available_now(
            job.writer(stream_df, Billing.from_folder(spark, messy_dir), warehouse)
        )

    first_batch, *remaining_batches = deliveries(messy[job.feed], 4)
    write_landing_file(tmp_path, job.feed, first_batch)
    run_stream()
    for records in remaining_batches:
        write_landing_file(tmp_path, job.feed, records)
    with crash_before_commit(warehouse[job.last_written]):
        run_stream()
    run_stream()
    run_stream()
    assert_same_rows(job.result(warehouse), run_sql(messy_dir, job.expected))


@pytest.mark.parametrize("name", ["upserts", "activity"])
def test_replaying_committed_batch_is_idempotent(
    spark, messy, messy_dir, tmp_path, warehouse, name
):
    job = JOBS[name]

    def run_stream() -> None:
        run_available_now(
            job.writer(read_stream(spark, str(tmp_path), job.feed), None, warehouse)
        )

    write_landing_file(tmp_path, job.feed, messy[job.feed][::2])
    with crash_after_commit(warehouse[job.last_written]):
        run_stream()
    write_landing_file(tmp_path, job.feed, messy[job.feed])
    run_stream()
    assert_same_rows(job.result(warehouse), run_sql(messy_dir, job.expected))


def test_quarantined_invoices_preserve_raw_values(spark, tmp_path, warehouse):
    # The amount is deliberately unparseable.
    malformed_invoice = invoice("2024-01-01", " 2024-01-31", "USD 87")
    data_dir = write_sources(
        tmp_path / "data", invoices=[malformed_invoice], **VALID_PARENT_TABLES
    )
    stream_df = read_stream(spark, data_dir, "invoices")
    run_available_now(
        invoices.validate_invoices(
            stream_df, Billing.from_folder(spark, data_dir), warehouse
        )
    )
    quarantined_rows = rows_of(warehouse[invoices.REJECTED_INVOICES].read())
    assert quarantined_rows == [(*malformed_invoice.values(), "missing_value")]


def test_monitor_changes_defaults_to_rocksdb_state_store(spark, messy_dir, warehouse):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(conf_key)
    changes.monitor_changes(
        read_stream(session, messy_dir, "invoice_changes"), warehouse
    )
    assert "RocksDB" in session.conf.get(conf_key)


def test_detects_checkpoint_reset(spark, warehouse):
    table = warehouse["rows"]
    table.append(spark.range(1), batch=5)
    assert is_new_batch(table, 6) and not is_new_batch(table, 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_new_batch(table, 0)
