"""Tests for applying the change log to stored tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from earnspan.corrections.changes import parse_change_log
from earnspan.corrections.ledger import RevenueLedger
from earnspan.plans import feeds, publish, restate, sql
from earnspan.plans.build import MART, SLICES, build_mart
from earnspan.revenue.mart import mart_from_slices
from earnspan.sources.billing import Billing, read_source
from earnspan.sources.files import Location
from tests.messy_data import HEADER
from tests.support import (
    VALID_PARENT_TABLES,
    assert_same_rows,
    make_billing,
    change,
    make_file_lines,
    invoice,
    make_raw_df,
    rows_of,
    run_sql,
    crash_before_commit,
)

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def make_january_invoice(amount: str | None, **overrides):
    return invoice("2024-01-01", "2024-01-31", amount, **overrides)


def make_february_invoice(amount: str | None, **overrides):
    return invoice("2024-02-01", "2024-02-29", amount, **overrides)


def make_change_log(spark, *changes):
    return make_raw_df(spark, "invoice_changes", changes)


def revenue(mart):
    return rows_of(mart.select("month", "mrr_usd"))


def test_merge_is_atomic_and_idempotent(spark, messy_dir, warehouse):
    billing = Billing.from_folder(spark, messy_dir)
    change_log = read_source(spark, messy_dir, "invoice_changes")
    feeds.store_invoices(billing, warehouse)
    with crash_before_commit(warehouse[feeds.INVOICES]):
        restate.merge_changes(change_log, warehouse)
    assert_same_rows(warehouse[feeds.INVOICES].read(), billing.invoices)

    restate.merge_changes(change_log, warehouse)
    merged_twice = restate.merge_changes(change_log, warehouse)
    assert_same_rows(merged_twice, run_sql(messy_dir, sql.MERGE_INVOICE_CHANGES))


def test_repeated_backfill_keeps_slices_and_mart_consistent(
    spark, messy_dir, warehouse
):
    billing = Billing.from_folder(spark, messy_dir)
    build_mart(billing, warehouse)
    corrected = restate.with_corrections(
        billing, read_source(spark, messy_dir, "invoice_changes")
    )
    for _ in range(2):
        mart = restate.backfill_months(
            corrected, warehouse, date(2025, 7, 15), date(2025, 12, 31)
        )
    assert_same_rows(mart, run_sql(messy_dir, sql.BACKFILL_MART_MONTHS))
    assert_same_rows(mart, mart_from_slices(warehouse[SLICES].read()))


def test_backfill_does_not_read_closed_months(spark, warehouse):
    billing = make_billing(
        spark, invoices=[make_january_invoice("5"), make_february_invoice("6")]
    )
    build_mart(billing, warehouse)
    for file in warehouse[SLICES].read().inputFiles():
        # Corrupt the file so the job fails if it reads it.
        Path(file.removeprefix("file://")).write_bytes(b"no longer Parquet")
    assert revenue(restate.backfill_months(billing, warehouse, FEB, FEB)) == [
        (JAN, 5),
        (FEB, 6),
    ]


class TestPublishingABackfill:
    @pytest.fixture(autouse=True)
    def published_build(self, spark, warehouse):
        build_mart(
            make_billing(
                spark, invoices=[make_january_invoice("5"), make_february_invoice("6")]
            ),
            warehouse,
        )
        publish.publish_tables(warehouse)

    @staticmethod
    def published(spark):
        slices, mart = (
            revenue(spark.table(name)) for name in publish.PUBLISHED_NAMES.values()
        )
        assert slices == mart
        return mart

    def test_closed_months_are_neither_read_nor_copied(self, spark, warehouse):
        january_partition = Path(
            publish.get_published_location(warehouse, SLICES), f"month={JAN}"
        )
        original_files = set(january_partition.iterdir())
        for file in warehouse[SLICES].read().inputFiles():
            # Corrupt the file so the job fails if it reads it.
            Path(file.removeprefix("file://")).write_bytes(b"no longer Parquet")
        for invoices, expected_february in ([make_february_invoice("7")], [(FEB, 7)]), (
            [],
            [],
        ):
            restate.backfill_months(
                make_billing(spark, invoices=invoices), warehouse, FEB, FEB
            )
            publish.publish_tables(warehouse)
            assert self.published(spark) == [(JAN, 5), *expected_february]
        assert set(january_partition.iterdir()) == original_files

    def test_next_run_completes_interrupted_partition_swap(self, spark, warehouse):
        original_move_to = Location.move_to

        def fail_on_draft_move(source, target):
            if "/drafts/" in str(source):
                raise RuntimeError("stopped by the test")
            original_move_to(source, target)

        restate.backfill_months(
            make_billing(spark, invoices=[make_february_invoice("7")]),
            warehouse,
            FEB,
            FEB,
        )
        with patch.object(Location, "move_to", fail_on_draft_move), pytest.raises(
            RuntimeError
        ):
            publish.publish_tables(warehouse)
        publish.publish_tables(warehouse)
        assert self.published(spark) == [(JAN, 5), (FEB, 7)]

    def test_publishes_all_pending_backfills(self, spark, warehouse):
        billing = make_billing(
            spark, invoices=[make_january_invoice("1"), make_february_invoice("2")]
        )
        for month in (JAN, FEB):
            restate.backfill_months(billing, warehouse, month, month)
        publish.publish_tables(warehouse)
        assert self.published(spark) == [(JAN, 1), (FEB, 2)]

    def test_table_is_readable_after_all_partitions_are_removed(self, spark, warehouse):
        restate.backfill_months(make_billing(spark), warehouse, JAN, FEB)
        publish.publish_tables(warehouse)
        assert self.published(spark) == []


def test_backfill_rejects_reversed_range(spark, warehouse):
    with pytest.raises(ValueError, match="lies after"):
        restate.backfill_months(make_billing(spark), warehouse, FEB, JAN)


class TestIncrementalRefresh:
    def test_drops_empty_cells_and_keeps_null_and_zero_totals(self, spark, warehouse):
        march_invoice = invoice("2024-03-01", "2024-03-31", "5", invoice_id="c")
        february_invoices = [
            make_february_invoice("5", invoice_id="b"),
            make_february_invoice(None, invoice_id=None),
        ]
        change_log = make_change_log(
            spark,
            change(1, "2026-01-05", "delete", {"invoice_id": "inv"}),
            change(2, "2026-01-05", "delete", {"invoice_id": "b"}),
            change(
                3,
                "2026-01-05",
                "insert",
                {**march_invoice, "invoice_id": "d", "amount_usd": "-5"},
            ),
        )
        billing = make_billing(
            spark,
            invoices=[make_january_invoice("5"), *february_invoices, march_invoice],
        )
        mart = restate.refresh_incrementally(billing, change_log, warehouse)
        assert revenue(mart) == [(FEB, None), (date(2024, 3, 1), 0)]

    def test_restart_applies_each_change_exactly_once(self, spark, warehouse):
        billing = make_billing(spark, invoices=[make_january_invoice("10")])
        period_update = change(1, "2026-01-05", "update", make_february_invoice("20"))
        restate.refresh_incrementally(billing, make_change_log(spark), warehouse)
        ledger = warehouse.section(warehouse[MART].note("ledger"))
        for table in (ledger["postings"], ledger["totals"], warehouse[MART]):
            with crash_before_commit(table):
                restate.refresh_incrementally(
                    billing, make_change_log(spark, period_update), warehouse
                )
            assert revenue(warehouse[MART].read()) == [(JAN, 10)]

        for _ in range(2):
            mart = restate.refresh_incrementally(
                billing, make_change_log(spark, period_update), warehouse
            )
        assert (
            revenue(mart) == [(FEB, 20)] and warehouse[MART].last_commit().version == 2
        )

        extended_log = make_change_log(
            spark,
            period_update,
            change(2, "2026-01-06", "update", make_february_invoice("30")),
        )
        assert revenue(
            restate.refresh_incrementally(billing, extended_log, warehouse)
        ) == [(FEB, 30)]

    def test_reversal_uses_originally_posted_country(self, spark, warehouse):
        tables = {**VALID_PARENT_TABLES, "invoices": [make_january_invoice("10")]}
        RevenueLedger(
            make_billing(spark, **tables), warehouse, by_dimension=True
        ).open()
        tables["customers"] = [{"customer_id": "cus", "country": "Elsewhere"}]
        ledger = RevenueLedger(
            make_billing(spark, **tables), warehouse, by_dimension=True
        )
        change_log = make_change_log(
            spark, change(1, "2026-01-05", "update", make_january_invoice("12"))
        )
        ledger.post(parse_change_log(change_log))
        assert rows_of(ledger.totals().select("country", "earned")) == [
            ("Elsewhere", 12)
        ]

    def test_single_invoice_batch_reads_one_bucket(self, spark, warehouse):
        invoices = [make_january_invoice("1", invoice_id=str(n)) for n in range(200)]
        billing = make_billing(spark, invoices=invoices)
        ledger = RevenueLedger(billing, warehouse, by_dimension=False)
        ledger.open()
        batch = parse_change_log(
            make_change_log(
                spark, change(1, "2026-01-05", "delete", {"invoice_id": "7"})
            )
        )
        (bucket_file,) = warehouse["opening"].read_near(batch).inputFiles()
        other_files = set(warehouse["opening"].read().inputFiles()) - {bucket_file}
        for file in other_files:
            # Corrupt the file so the job fails if it reads it.
            Path(file.removeprefix("file://")).write_bytes(b"no longer Parquet")
        ledger.post(batch)
        assert len(other_files) == 15 and rows_of(ledger.totals().select("earned")) == [
            (199,)
        ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_result_is_independent_of_delivery_order(spark, warehouse, order):
    csv_lines = [
        HEADER,
        "void,,,,,2024-02-01,2024-02-29,7",
        "new,,,,,2024-02-01,2024-02-29,500",
    ]
    latest_update = change(2, "2026-01-06", "update", make_january_invoice("20"))
    deliveries = [
        {
            "log": make_change_log(
                spark,
                latest_update,
                change(3, "2026-01-06", "delete", {"invoice_id": "void"}),
            )
        },
        {
            "log": make_change_log(
                spark, change(9, "2026-01-05", "update", make_january_invoice("14"))
            )
        },
        {
            "lines": make_raw_df(
                spark, "invoice_csv_lines", make_file_lines("a", csv_lines)
            )
        },
    ]
    billing = make_billing(spark, invoices=[make_january_invoice("10")])
    for index in order:
        mart = restate.apply_delivery(billing, warehouse, **deliveries[index])
    assert revenue(mart) == revenue(warehouse[SLICES].read()) == [(JAN, 20), (FEB, 500)]
