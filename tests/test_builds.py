"""Tests for the warehouse tables written by batch jobs, including crash recovery and reruns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from earnspan.plans import checked, feeds, ingest, restate
from earnspan.plans.build import MART, SLICES, build_mart
from earnspan.quality.report import source_report
from earnspan.quality.screening import validate_sources
from earnspan.quality.violations import find_duplicate_cells
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import BILLING_TABLES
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
    crash_before_commit,
    write_sources,
)

JANUARY_INVOICE = invoice("2024-01-01", "2024-01-31", "31")
MARCH_INVOICE = invoice("2024-03-01", "2024-03-31", "62", invoice_id="other")


def make_valid_billing(spark, *invoices, **tables) -> Billing:
    return make_billing(
        spark, **{**VALID_PARENT_TABLES, "invoices": invoices, **tables}
    )


def revenue(table) -> list[tuple[date, Decimal]]:
    return rows_of(table.read().select("month", "mrr_usd"))


def versions(warehouse) -> tuple[int, ...]:
    return tuple(warehouse[name].last_commit().version for name in (SLICES, MART))


class TestFullBuild:
    def test_removes_month_without_invoices_from_both_tables(self, spark, warehouse):
        build_mart(make_valid_billing(spark, JANUARY_INVOICE, MARCH_INVOICE), warehouse)
        build_mart(make_valid_billing(spark, MARCH_INVOICE), warehouse)
        assert (
            revenue(warehouse[SLICES])
            == revenue(warehouse[MART])
            == [(date(2024, 3, 1), 62)]
        )
        assert spark.table("stg_invoices").count() == 1

    def test_grain_check_fails_only_after_duplicate_load(self, spark, warehouse):
        mart = build_mart(make_billing(spark, invoices=[JANUARY_INVOICE]), warehouse)
        assert find_duplicate_cells(mart).isEmpty()
        warehouse[MART].append(mart)
        duplicates = rows_of(find_duplicate_cells(warehouse[MART].read()))
        assert duplicates == [(date(2024, 1, 1), None, None, 2, 62)]

    @pytest.mark.parametrize("unfinished", [SLICES, MART])
    def test_resume_runs_each_step_exactly_once(
        self, spark, tmp_path, warehouse, unfinished
    ):
        billing = Billing.from_folder(
            spark, write_sources(tmp_path / "data", invoices=[JANUARY_INVOICE])
        )
        with crash_before_commit(warehouse[unfinished]):
            build_mart(billing, warehouse)
        for _ in range(2):
            build_mart(billing, warehouse, resume=True)
        assert revenue(warehouse[MART]) == [(date(2024, 1, 1), 31)]
        assert versions(warehouse) == (1, 1)

    def test_resume_rebuilds_slices_when_sources_change(
        self, spark, tmp_path, warehouse
    ):
        for invoices in ([JANUARY_INVOICE], [JANUARY_INVOICE, MARCH_INVOICE]):
            data_dir = write_sources(tmp_path / "data", invoices=invoices)
            build_mart(Billing.from_folder(spark, data_dir), warehouse, resume=True)
        assert revenue(warehouse[MART]) == [
            (date(2024, 1, 1), 31),
            (date(2024, 3, 1), 62),
        ]


class TestGatedBuild:
    def test_invalid_source_leaves_stored_tables_unchanged(self, spark, warehouse):
        assert not checked.build_if_valid(
            make_valid_billing(spark, JANUARY_INVOICE), warehouse
        ).failed
        assert warehouse[checked.REPORT].read().count() == 32

        invalid_billing = make_valid_billing(spark, MARCH_INVOICE, MARCH_INVOICE)
        outcome = checked.build_if_valid(invalid_billing, warehouse)
        assert outcome.failed and outcome.skipped and versions(warehouse) == (1, 1)
        statuses = rows_of(
            checked.get_relation_statuses(invalid_billing, warehouse, outcome)
        )
        assert {("invoices", "failed", 2, 1), ("mart", "skipped", 1, None)} <= set(
            statuses
        )

    def test_product_and_mart_check_failures_do_not_block_build(self, spark, warehouse):
        billing = make_valid_billing(
            spark, JANUARY_INVOICE, products=[{}], schools=[{"school_id": "scl"}]
        )
        outcome = checked.build_if_valid(billing, warehouse)
        assert not outcome.skipped and revenue(warehouse[MART]) == [
            (date(2024, 1, 1), 31)
        ]
        assert sorted(tuple(failure[:3]) for failure in outcome.failures) == [
            ("invoices", "product_id", "relationships"),
            ("mart", "use_case", "not_null"),
            ("products", "product_id", "not_null"),
        ]


class TestQuarantine:
    def test_splits_all_rows_into_valid_and_quarantined(self, spark, messy_dir):
        billing = Billing.from_folder(spark, messy_dir)
        result = validate_sources(billing)
        for table in BILLING_TABLES:
            combined = result.kept[table].unionByName(
                result.quarantined[table].drop("reasons")
            )
            assert_same_rows(combined, billing[table].distinct())
        assert checked.failed_checks(source_report(result.kept)) == []

    def test_cascades_from_invalid_school_to_subscriptions_and_invoices(
        self, spark, warehouse
    ):
        billing = make_valid_billing(
            spark,
            invoice("2024-01-31", "2024-01-01", None, invoice_date=None),
            schools=[{"school_id": "scl", "use_case": "other"}],
        )
        assert checked.build_from_valid_rows(billing, warehouse).isEmpty()
        quarantine = warehouse.section("quarantine")
        reasons = {
            table: quarantine[table].read().select("reasons")
            for table in BILLING_TABLES
        }
        assert {table: rows_of(df) for table, df in reasons.items()} == {
            "schools": [(["unaccepted_use_case"],)],
            "subscriptions": [(["orphaned_school_id"],)],
            "invoices": [
                (["missing_amount_usd", "reversed_period", "orphaned_subscription_id"],)
            ],
            "customers": [],
            "products": [],
        }


class TestAppendingDeliveries:
    @pytest.fixture
    def lines(self, spark, warehouse):
        feeds.store_invoices(make_valid_billing(spark, JANUARY_INVOICE), warehouse)
        # Synthetic delivery: an existing ID, a duplicated new ID, a missing ID and a malformed line.
        csv_lines = [
            HEADER,
            "inv,,,,,,,1",
            "new,,,,,,,2",
            "new,,,,,,,3",
            ",,,,,,,4",
            "broken",
        ]
        return make_raw_df(spark, "invoice_csv_lines", make_file_lines("a", csv_lines))

    def test_appends_after_change_log_merge(self, spark, lines, warehouse):
        change_log = make_raw_df(
            spark,
            "invoice_changes",
            [change(7, "2026-01-05", "update", JANUARY_INVOICE)],
        )
        restate.merge_changes(change_log, warehouse)
        ingest.append_delivery(lines, warehouse)
        stored_invoices = warehouse[feeds.INVOICES].read()
        assert rows_of(stored_invoices.select("invoice_id", "last_change_id")) == [
            ("inv", 7),
            ("new", None),
        ]

    def test_is_idempotent_after_crash_or_rerun(self, lines, warehouse):
        with crash_before_commit(warehouse[feeds.INVOICES]):
            ingest.append_delivery(lines, warehouse)
        assert rows_of(ingest.append_delivery(lines, warehouse)) == [("a", 2, 2, 1, 2)]
        assert rows_of(ingest.append_delivery(lines, warehouse)) == [("a", 2, 3, 0, 0)]

        stored_invoices = warehouse[feeds.INVOICES].read()
        assert rows_of(stored_invoices.select("invoice_id", "amount_usd")) == [
            ("inv", 31),
            ("new", 2),
        ]
        assert rows_of(warehouse.section("quarantine")["deliveries"].read()) == [
            ("a", 5, ",,,,,,,4", "missing_id"),
            ("a", 6, "broken", "malformed"),
        ]
