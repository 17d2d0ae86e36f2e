"""End-to-end tests for CLI commands: argument parsing, output tables and exit codes."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest

from earnspan.cli import EXIT_CHECKS_FAILED, main
from tests.messy_data import HEADER
from tests.support import (
    VALID_PARENT_TABLES,
    change,
    make_file_lines,
    invoice,
    rows_of,
    write_sources,
)

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
ORIGINAL_INVOICE = invoice("2024-01-31", "2024-02-01", "10")


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("source"),
        invoices=[ORIGINAL_INVOICE],
        invoice_changes=[
            change(1, "2026-01-05", "update", {**ORIGINAL_INVOICE, "amount_usd": "14"})
        ],
        invoice_csv_lines=make_file_lines(
            "a", [HEADER, "new,cus,sub,prd,,2024-03-01,2024-03-31,500"]
        ),
        **VALID_PARENT_TABLES,
    )


def revenue(warehouse):
    return rows_of(warehouse["mart"].read().select("month", "mrr_usd"))


def test_build_then_backfill_then_refresh(source, warehouse):
    assert main(["build", source, warehouse.location]) == 0
    assert revenue(warehouse) == [(JAN, 5), (FEB, 5)]
    assert main(["backfill", source, warehouse.location, "2024-02", "2024-12"]) == 0
    assert revenue(warehouse) == [(JAN, 5), (FEB, 7)]
    assert main(["full-refresh", source, warehouse.location]) == 0
    assert rows_of(warehouse["restated_cells"].read().select("month", "delta_usd")) == [
        (JAN, 2)
    ]


def test_build_uses_stored_invoices_after_merge_changes(source, warehouse):
    assert main(["merge-changes", source, warehouse.location]) == 0
    assert main(["build", source, warehouse.location]) == 0
    assert revenue(warehouse) == [(JAN, 7), (FEB, 7)]


@pytest.mark.parametrize("between", [[], ["full-refresh"]])
def test_incremental_refresh_includes_invoices_from_new_export(
    spark, tmp_path, warehouse, between
):
    tables = {
        "invoice_changes": [change(1, "2026-01-05", "delete", ORIGINAL_INVOICE)],
        **VALID_PARENT_TABLES,
    }
    source = write_sources(tmp_path / "data", invoices=[ORIGINAL_INVOICE], **tables)
    assert (
        main(["incremental-refresh", source, warehouse.location, "--no-publish"]) == 0
    )
    march_invoice = invoice("2024-03-01", "2024-03-31", "500", invoice_id="new")
    write_sources(
        tmp_path / "data", invoices=[ORIGINAL_INVOICE, march_invoice], **tables
    )
    for command in (*between, "incremental-refresh", "check-mart"):
        assert main([command, source, warehouse.location]) == 0
        assert revenue(warehouse) == [(MAR, 500)]


def test_all_refresh_modes_preserve_appended_invoices(source, warehouse):
    for command in ("append-files", "build"):
        assert main([command, source, warehouse.location]) == 0
    for command_line in (
        "backfill 2024-01 2024-12",
        "full-refresh",
        "incremental-refresh",
        "check",
    ):
        command, *months = command_line.split()
        assert main([command, source, warehouse.location, *months]) == 0
        assert revenue(warehouse) == [(JAN, 7), (FEB, 7), (MAR, 500)]


def test_corrupted_mart_cell_fails_checks_and_is_reported(
    spark, source, warehouse, tmp_path, caplog
):
    assert main(["check", source]) == 0
    assert main(["incremental-refresh", source, warehouse.location]) == 0
    mart = warehouse["mart"]
    failures_path = str(tmp_path / "failures")
    mart_df = mart.read()
    mart.replace_where(
        "month = '2024-02-01'", mart_df.withColumn("mrr_usd", -mart_df.mrr_usd)
    )
    assert main(["check", source, warehouse.location]) == EXIT_CHECKS_FAILED
    assert "mart.mrr_usd fails the reconciles check" in caplog.text
    assert (
        main(["check-mart", source, warehouse.location, "--output", failures_path])
        == EXIT_CHECKS_FAILED
    )
    assert rows_of(spark.read.parquet(failures_path)) == [
        ("cell", FEB, "customer_training", "Arvenia", -7, 7),
        ("reconciles", None, "customer_training", "Arvenia", 0, 14),
    ]


def test_external_readers_see_only_latest_build(spark, source, warehouse):
    for command in ("build", "full-refresh"):
        assert main([command, source, warehouse.location]) == 0
    for name in ("mart_mrr_by_use_case", "int_invoice_amortized"):
        table_path = f"{warehouse.location}/published/{name}"
        by_name = spark.sql(f"SELECT month, mrr_usd FROM {name}")
        by_path = spark.newSession().read.parquet(table_path).select("month", "mrr_usd")
        duckdb_result = duckdb.sql(
            f"SELECT month, mrr_usd FROM '{table_path}/*/*.parquet' ORDER BY 1"
        )
        assert (
            rows_of(by_name)
            == rows_of(by_path)
            == duckdb_result.fetchall()
            == [(JAN, 7), (FEB, 7)]
        )


def test_gated_build_reports_skipped_build(messy_dir, warehouse, capsys):
    assert main(["gated-build", messy_dir, warehouse.location]) == EXIT_CHECKS_FAILED
    assert "skipped" in capsys.readouterr().out and not warehouse["mart"].exists()


def test_builds_mart_from_exported_csv(source, tmp_path, warehouse):
    assert main(["export-csv", source, str(tmp_path / "csv")]) == 0
    assert main(["build-from-csv", str(tmp_path / "csv"), warehouse.location]) == 0
    assert revenue(warehouse) == [(JAN, 5), (FEB, 5)]
    assert warehouse["quality_report"].read().filter("passed").count() == 32


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("parse-files", "parsed_lines", 1),
        ("append-files", "invoices", 2),
        ("merge-changes", "invoices", 1),
        ("history", "invoice_history", 1),
        ("stream upserts", "invoice_states", 1),
    ],
)
def test_command_writes_output_table(source, warehouse, command, table, n_rows):
    name, *options = command.split()
    assert main([name, source, warehouse.location, *options]) == 0
    assert warehouse[table].read().count() == n_rows


def test_lists_named_queries_and_writes_results(spark, source, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "month_spine" in capsys.readouterr().out
    assert (
        main(["query", source, "month_spine", "--output", str(tmp_path / "out")]) == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [(JAN,), (FEB,)]


def test_invalid_month_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["backfill", "in", "out", "July", "2025-12"])
    assert "is not a month" in capsys.readouterr().err
