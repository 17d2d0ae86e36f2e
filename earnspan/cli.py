"""Command-line interface for running jobs, with input and output paths as arguments.

The exit status is 0 on success and 3 if quality checks failed, so that a scheduler can distinguish
bad data from a crash.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earnspan.catalog import discover_queries
from earnspan.corrections.changes import parse_change_log
from earnspan.plans import build, checked, feeds, ingest, publish, restate
from earnspan.quality.report import build_quality_report
from earnspan.quality.stored_mart import find_mart_failures
from earnspan.session import get_session
from earnspan.sources.billing import Billing, read_source
from earnspan.sources.csv_files import export_csv
from earnspan.sources.scratch import materialize
from earnspan.sources.tables import Table, Warehouse
from earnspan.streaming import changes, invoices, runner

EXIT_CHECKS_FAILED = 3

_PATH_ARGUMENT_HELP = {
    "source": "data folder that holds each source table as <table>.parquet",
    "csv": "folder that holds each export as <table>.csv or as files in <table>/",
    "target": "warehouse folder that the job's tables are stored in",
    "table": "folder of one stored table",
}

# Maps each streaming job to its source table.
_STREAM_SOURCE_TABLES = {
    "mart": "invoices",
    "validation": "invoices",
    "files": "invoice_csv_lines",
    "upserts": "invoice_changes",
    "restatement": "invoice_changes",
    "activity": "invoice_changes",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("earnspan").setLevel(logging.INFO)
    status = options.run(options) or 0
    if options.publish:
        _publish(options)
    return status


def _build(options: Namespace) -> None:
    """Build and store the slices and the mart."""
    build.build_mart(
        _load_current_billing(options), _warehouse(options), resume=options.resume
    )


def _publish(options: Namespace) -> None:
    """Publish the stored slices and mart as plain Parquet folders and as views in the catalog."""
    publish.publish_tables(_warehouse(options))


def _gated_build(options: Namespace) -> int:
    """Validate the sources, and build only if the mart's upstream sources pass."""
    billing = _load_current_billing(options)
    warehouse = _warehouse(options)
    outcome = checked.build_if_valid(billing, warehouse)
    checked.get_relation_statuses(billing, warehouse, outcome).show()
    return EXIT_CHECKS_FAILED if outcome.failed else 0


def _quarantine_build(options: Namespace) -> None:
    """Quarantine rows that fail a source check, and build from the valid rows."""
    checked.build_from_valid_rows(_load_current_billing(options), _warehouse(options))


def _check(options: Namespace) -> int:
    """Run all quality checks and log those that fail."""
    if options.target:
        report = build_quality_report(
            _load_current_billing(options), _warehouse(options)[build.MART].read()
        )
    else:
        report = build_quality_report(_billing(options))
    return EXIT_CHECKS_FAILED if checked.failed_checks(report) else 0


def _check_mart(options: Namespace) -> int:
    """Validate a stored mart against its current invoices and list the failing cells and groups."""
    mart = _warehouse(options)[build.MART].read()
    failures = materialize(
        find_mart_failures(mart, _load_current_billing(options)), "failures"
    )
    _write_or_show(failures, options)
    return 0 if failures.isEmpty() else EXIT_CHECKS_FAILED


def _export_csv(options: Namespace) -> None:
    """Write the five billing tables as CSV files."""
    export_csv(get_session(), options.source, options.csv)


def _load_csv(options: Namespace) -> None:
    """Load the five CSV exports into stored source tables."""
    ingest.load_csv_exports(options.csv, _warehouse(options))


def _build_from_csv(options: Namespace) -> int:
    """Load the CSV exports, build slices and mart, and store the quality report."""
    outcome = checked.build_from_exports(options.csv, _warehouse(options))
    return EXIT_CHECKS_FAILED if outcome.failed else 0


def _parse_files(options: Namespace) -> None:
    """Parse delivered invoice files into valid and rejected lines."""
    ingest.parse_delivery(
        _read_source_table(options, "invoice_csv_lines"), _warehouse(options)
    )


def _append_files(options: Namespace) -> None:
    """Append delivered invoices to the stored invoices, and log a load summary for each file."""
    warehouse = _warehouse(options)
    feeds.store_invoices(_billing(options), warehouse)
    load_summary = ingest.append_delivery(
        _read_source_table(options, "invoice_csv_lines"), warehouse
    )
    warehouse["delivery_log"].append(load_summary)


def _merge_changes(options: Namespace) -> None:
    """Apply the change log to the stored invoices."""
    feeds.store_invoices(_billing(options), _warehouse(options))
    restate.merge_changes(
        _read_source_table(options, "invoice_changes"), _warehouse(options)
    )


def _history(options: Namespace) -> None:
    """Store the audit trail of invoice versions."""
    restate.store_history(
        _read_source_table(options, "invoice_changes"), _warehouse(options)
    )


def _refresh(options: Namespace) -> None:
    """Ingest delivered invoice files or changes, and refresh the invoices, slices and mart."""
    spark = get_session()
    lines = (
        read_source(spark, options.files, "invoice_csv_lines")
        if options.files
        else None
    )
    change_log = (
        read_source(spark, options.changes, "invoice_changes")
        if options.changes
        else None
    )
    restate.apply_delivery(
        _billing(options), _warehouse(options), lines=lines, log=change_log
    )


def _full_refresh(options: Namespace) -> None:
    """Rebuild a stored mart from corrected invoices, and store the cells that changed."""
    warehouse = _warehouse(options)
    warehouse["restated_cells"].replace(
        restate.refresh_in_full(_apply_changes_and_load_billing(options), warehouse)
    )


def _backfill(options: Namespace) -> None:
    """Rebuild a range of months of a stored mart from corrected invoices."""
    restate.backfill_months(
        _apply_changes_and_load_billing(options),
        _warehouse(options),
        options.first,
        options.last,
    )


def _incremental_refresh(options: Namespace) -> None:
    """Apply unprocessed changes to the stored mart."""
    change_log = _read_source_table(options, "invoice_changes")
    restate.refresh_incrementally(_billing(options), change_log, _warehouse(options))


def _stream(options: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint in the target."""
    source_stream = runner.read_stream(
        get_session(),
        options.source,
        _STREAM_SOURCE_TABLES[options.job],
        options.files_per_batch,
    )
    billing = _billing(options)
    warehouse = _warehouse(options)
    writer_factories: dict[str, Callable[[], DataStreamWriter]] = {
        "mart": lambda: invoices.maintain_mart(source_stream, billing, warehouse),
        "validation": lambda: invoices.validate_invoices(
            source_stream, billing, warehouse
        ),
        "files": lambda: invoices.ingest_files(source_stream, warehouse),
        "upserts": lambda: changes.upsert_invoices(source_stream, warehouse),
        "restatement": lambda: changes.track_restatement(
            source_stream, billing, warehouse
        ),
        "activity": lambda: changes.monitor_changes(source_stream, warehouse),
    }
    writer = writer_factories[options.job]()
    if options.every:
        runner.run_at_interval(writer, options.every)
    else:
        runner.run_available_now(writer)


def _compact(options: Namespace) -> None:
    """Compact a stored table after many small appends."""
    Table(get_session(), options.table).compact()


def _unused(options: Namespace) -> None:
    """List the folders that a stored table no longer needs."""
    for folder in Table(get_session(), options.table).unused_folders():
        print(folder)


def _show(options: Namespace) -> None:
    """Preview a stored table."""
    Table(get_session(), options.table).read().show(truncate=False)


def _query(options: Namespace) -> None:
    """Run a named query; write its full result as Parquet, or preview it."""
    _write_or_show(
        discover_queries()[options.name](get_session(), options.source), options
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list(options: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:35} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "earnspan", description="Recurring-revenue analytics on Spark"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, publish=False)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARGUMENT_HELP[path_arg])
        return subparser

    def add_mart_command(
        name: str, handler: Callable, source_arg: str = "source"
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, source_arg, "target")
        subparser.add_argument(
            "--no-publish",
            dest="publish",
            action="store_false",
            help="leave published/ as it is",
        )
        subparser.set_defaults(publish=True)
        return subparser

    add_mart_command("build", _build).add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped build of these sources finished",
    )
    add_mart_command("gated-build", _gated_build)
    add_mart_command("quarantine-build", _quarantine_build)
    add_command("publish", _publish, "target")
    add_command("check", _check, "source").add_argument(
        "target",
        nargs="?",
        help="warehouse whose mart is checked in place of a fresh one",
    )
    add_command("check-mart", _check_mart, "source", "target").add_argument(
        "--output", help="new folder to write the failing rows to"
    )
    add_command("export-csv", _export_csv, "source", "csv")
    add_command("load-csv", _load_csv, "csv", "target")
    add_mart_command("build-from-csv", _build_from_csv, "csv")
    add_command("parse-files", _parse_files, "source", "target")
    add_command("append-files", _append_files, "source", "target")
    add_command("merge-changes", _merge_changes, "source", "target")
    add_command("history", _history, "source", "target")
    add_mart_command("full-refresh", _full_refresh)
    add_mart_command("incremental-refresh", _incremental_refresh)

    refresh_parser = add_mart_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--files", help="data folder whose invoice_csv_lines are taken"
    )
    refresh_parser.add_argument(
        "--changes", help="data folder whose invoice_changes are taken"
    )

    backfill_parser = add_mart_command("backfill", _backfill)
    for bound in ("first", "last"):
        backfill_parser.add_argument(
            bound, type=_month, help=f"{bound} month to rebuild, as YYYY-MM"
        )

    stream_parser = add_command("stream", _stream, "source", "target")
    stream_parser.add_argument("job", choices=_STREAM_SOURCE_TABLES)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )

    query_parser = add_command("query", _query, "source")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("--output", help="new folder to write the result to")

    add_command("compact", _compact, "table")
    add_command("unused", _unused, "table")
    add_command("show", _show, "table")
    add_command("list", _list)
    return parser


def _month(text: str) -> date:
    try:
        return datetime.strptime(text, "%Y-%m").date()
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2025-07"
        ) from None


def _read_source_table(options: Namespace, table: str) -> DataFrame:
    return read_source(get_session(), options.source, table)


def _billing(options: Namespace) -> Billing:
    return Billing.from_folder(get_session(), options.source)


def _load_current_billing(options: Namespace) -> Billing:
    return feeds.get_current_billing(_billing(options), _warehouse(options))


def _apply_changes_and_load_billing(options: Namespace) -> Billing:
    """Record the source change log in the warehouse and return the current billing tables."""
    feeds.record_changes(
        parse_change_log(_read_source_table(options, "invoice_changes")),
        _warehouse(options),
    )
    return _load_current_billing(options)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(get_session(), options.target)
