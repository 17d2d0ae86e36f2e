"""Builds with data quality checks that report failures, skip the build or quarantine rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from earnspan.operators.rows import union_all
from earnspan.plans.build import MART, SLICES, build_mart
from earnspan.plans.ingest import load_csv_exports
from earnspan.quality.report import mart_report, source_report
from earnspan.quality.rules import PARENT_TABLES
from earnspan.quality.screening import validate_sources
from earnspan.revenue.attribution import attributed_once
from earnspan.revenue.mart import MART_SOURCES
from earnspan.session import run_concurrently
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import BILLING_TABLES
from earnspan.sources.scratch import materialize
from earnspan.sources.tables import Warehouse

REPORT = "quality_report"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOutcome:
    """The result of a build. ``failures`` holds the report rows of the failed checks."""

    failures: list[Row]
    skipped: bool = False

    @property
    def failed(self) -> bool:
        return bool(self.failures)


def failed_checks(report: DataFrame) -> list[Row]:
    """Collect and log the failing rows of a report, which has one row per declared check."""
    failures = report.filter(~F.col("passed")).collect()
    for table, column, check, count, _ in failures:
        _log.warning("%s.%s fails the %s check %d times", table, column, check, count)
    return failures


def build_and_report(billing: Billing, warehouse: Warehouse) -> BuildOutcome:
    """Build from all rows and write the full quality report. Failed checks are non-blocking."""
    billing.publish_views()
    mart, source_results = run_concurrently(
        billing.spark,
        [
            lambda: build_mart(billing, warehouse),
            lambda: materialize(source_report(billing), "source-report"),
        ],
    )
    warehouse[REPORT].replace(source_results.unionByName(mart_report(billing, mart)))
    return BuildOutcome(failed_checks(warehouse[REPORT].read()))


def build_from_exports(csv_dir: str, warehouse: Warehouse) -> BuildOutcome:
    """Build the source tables, staging views, slices, mart and report from CSV exports."""
    sources = load_csv_exports(csv_dir, warehouse)
    return build_and_report(Billing.from_raw(sources), warehouse)


def build_if_valid(billing: Billing, warehouse: Warehouse) -> BuildOutcome:
    """Validate the sources first, and build only if those that feed the mart pass.

    A skipped build leaves the stored slices and mart unchanged. A mart that fails its own
    checks is still written. The stored report covers the checks that were run.
    """
    billing.publish_views()
    report_table = warehouse[REPORT]
    report_table.replace(source_report(billing))
    failures = failed_checks(report_table.read())
    if any(map(_is_mart_source_check, failures)):
        return BuildOutcome(failures, skipped=True)
    with attributed_once(billing) as weighted:
        mart = build_mart(billing, warehouse, weighted=weighted)
        report_table.append(mart_report(billing, mart, weighted))
    return BuildOutcome(
        failures
        + failed_checks(report_table.read().filter(F.col("table_name") == MART))
    )


def build_from_valid_rows(billing: Billing, warehouse: Warehouse) -> DataFrame:
    """Quarantine the rows that violate a source rule, and return the mart built from the rest.

    Invalid rows are written to ``quarantine/<table>`` with the list of their ``reasons``.
    """
    validation = validate_sources(billing)
    warehouse.section("quarantine").replace_all(validation.quarantined)
    return build_mart(validation.kept, warehouse)


def get_relation_statuses(
    billing: Billing, warehouse: Warehouse, outcome: BuildOutcome
) -> DataFrame:
    """Return each relation's status, row count and number of failed checks after a build."""
    statuses = []
    for relation in (*BILLING_TABLES, SLICES, MART):
        n_failed = sum(failure.table_name == relation for failure in outcome.failures)
        status = "failed" if n_failed else "passed"
        if relation in BILLING_TABLES:
            df = billing[relation]
        else:
            table = warehouse[relation]
            df = table.read() if table.exists() else warehouse.spark.range(0)
            if outcome.skipped:
                status, n_failed = "skipped", None
        statuses.append(
            df.agg(
                F.lit(relation).alias("relation"),
                F.lit(status).alias("status"),
                F.count("*").alias("n_rows"),
                F.lit(n_failed).cast("long").alias("failed_checks"),
            )
        )
    return union_all(statuses)


def _is_mart_source_check(check: Row) -> bool:
    """Return whether every table that the check reads is a source of the mart."""
    tables = {check.table_name}
    if check.check_name == "relationships":
        tables.add(PARENT_TABLES[check.table_name, check.column_name])
    return tables <= set(MART_SOURCES)
