"""Validate source rows and quarantine those that fail data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.constraints import (
    deduplicate_and_flag_conflicts,
    find_orphan_keys,
    repeated_keys,
)
from earnspan.operators.joins import flag_any_candidates, flag_matches
from earnspan.operators.skew import has_small_input
from earnspan.quality.rules import REQUIRED_COLUMNS, accepted_values, get_foreign_keys
from earnspan.revenue.invoices import is_dated_outside_period, has_valid_period
from earnspan.session import run_concurrently
from earnspan.sources.billing import Billing
from earnspan.sources.schemas import INVOICE_COLUMNS, PRIMARY_KEY
from earnspan.sources.scratch import materialize, materialized
from earnspan.sources.staging import stage
from earnspan.sources.tables import Warehouse

ACCEPTED_OUTCOME = "accepted"

# Parent tables come before their children; tables within a level do not depend on each other.
_DEPENDENCY_LEVELS = (
    ("schools", "products", "customers"),
    ("subscriptions",),
    ("invoices",),
)


@dataclass(frozen=True)
class ValidationResult:
    """Deduplicated source rows, split into valid rows and quarantined rows with ``reasons``."""

    kept: Billing
    quarantined: dict[str, DataFrame]


def validate_sources(billing: Billing) -> ValidationResult:
    """Deduplicate the five source tables and validate them against all source rules.

    Conflicting rows with the same primary key are all quarantined, as there is no way to tell
    which is correct. Parent tables are validated first and rejections cascade to child rows, so
    the remaining rows pass every source check.
    """
    valid_tables: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    reasons = F.col("reasons")

    def validate(table: str) -> DataFrame:
        return _validate_table(table, billing[table], valid_tables)

    for level in _DEPENDENCY_LEVELS:
        results = run_concurrently(
            billing.spark, [partial(validate, table) for table in level]
        )
        for table, df in zip(level, results, strict=True):
            valid_tables[table] = df.filter(reasons == "").drop("reasons")
            rejected = df.filter(reasons != "")
            quarantined[table] = rejected.withColumn("reasons", F.split(reasons, ","))
    return ValidationResult(billing.replacing(**valid_tables), quarantined)


def validate_incoming_invoices(raw_invoices: DataFrame, billing: Billing) -> DataFrame:
    """Parse incoming invoices and set ``outcome`` to the first failed check, or ``accepted``.

    No check depends on other invoices, so arrival order does not matter. Rejected rows keep
    their original string values in the ``raw`` struct.
    """
    outcome = F.when(
        F.greatest(*map(F.isnull, REQUIRED_COLUMNS["invoices"])), "missing_value"
    )
    df = raw_invoices
    for key, parent in get_foreign_keys("invoices").items():
        df = flag_matches(
            df, billing[parent], key, f"_known_{key}", keyed_like=raw_invoices
        )
        outcome = outcome.when(
            ~F.col(f"_known_{key}"), f"unknown_{key.removesuffix('_id')}"
        )
    outcome = (
        outcome.when(~has_valid_period(), "reversed_period")
        .when(is_dated_outside_period(), "date_outside_period")
        .otherwise(ACCEPTED_OUTCOME)
    )
    return (
        stage(df.withColumn("raw", F.struct(*INVOICE_COLUMNS)))
        .select(*INVOICE_COLUMNS, "raw", outcome.alias("outcome"))
        .withColumn("raw", F.when(F.col("outcome") != ACCEPTED_OUTCOME, F.col("raw")))
    )


def _validate_table(
    table: str, staged: DataFrame, valid_tables: dict[str, DataFrame]
) -> DataFrame:
    """Deduplicate and materialize a staged table with comma-separated failure ``reasons``.

    Rows with a unique primary key and valid foreign keys only need row-level checks. For large
    tables, these rows are identified from the key columns alone, and only the rest are joined.
    """
    if has_small_input(staged):
        return materialize(_validate_rows(table, staged, staged, valid_tables), table)
    scratch_table = Warehouse.scratch(staged.sparkSession)[table]
    needs_key_check = F.col("_in_doubt")
    row_level_results = staged.withColumn(
        "reasons", _format_reasons(_build_row_level_checks(table))
    )
    scratch_table.append(
        flag_any_candidates(
            row_level_results,
            _find_invalid_keys(table, staged, valid_tables),
            "_in_doubt",
        )
    )
    with materialized(
        scratch_table.read().filter(needs_key_check).select(*staged.columns), table
    ) as candidates:
        validated = _validate_rows(table, candidates, staged, valid_tables)
        scratch_table.append(validated.withColumn("_in_doubt", F.lit(False)))
    return scratch_table.read().filter(~needs_key_check).drop("_in_doubt")


def _find_invalid_keys(
    table: str, staged: DataFrame, valid_tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return duplicate primary keys and foreign keys with no valid parent, by column name."""
    invalid_keys = {PRIMARY_KEY[table]: repeated_keys(staged, [PRIMARY_KEY[table]])}
    for column, parent in get_foreign_keys(table).items():
        invalid_keys[column] = find_orphan_keys(staged, valid_tables[parent], column)
    write_tasks = [
        partial(materialize, df.select(key), "faulty-keys")
        for key, df in invalid_keys.items()
    ]
    return dict(
        zip(
            invalid_keys,
            run_concurrently(staged.sparkSession, write_tasks),
            strict=True,
        )
    )


def _validate_rows(
    table: str, df: DataFrame, staged: DataFrame, valid_tables: dict[str, DataFrame]
) -> DataFrame:
    """Deduplicate a subset of a staged table and apply all checks to it.

    ``df`` must include every staged row for each primary key it contains.
    """
    df = deduplicate_and_flag_conflicts(df, PRIMARY_KEY[table], "_conflicting")
    conditions = _build_row_level_checks(table)
    conditions[f"conflicting_{PRIMARY_KEY[table]}"] = F.col("_conflicting")
    for column, parent in get_foreign_keys(table).items():
        df = flag_matches(
            df, valid_tables[parent], column, f"_kept_{column}", keyed_like=staged
        )
        conditions[f"orphaned_{column}"] = F.col(column).isNotNull() & ~F.col(
            f"_kept_{column}"
        )
    return df.select(*staged.columns, _format_reasons(conditions).alias("reasons"))


def _build_row_level_checks(table: str) -> dict[str, Column]:
    """Return the failure conditions that do not depend on other rows, keyed by reason."""
    conditions: dict[str, Column] = {
        f"missing_{name}": F.isnull(name) for name in REQUIRED_COLUMNS[table]
    }
    for column, accepted in accepted_values(table).items():
        conditions[f"unaccepted_{column}"] = ~F.col(column).isin(*accepted)
    if table == "invoices":
        conditions["reversed_period"] = ~has_valid_period()
        conditions["date_outside_period"] = is_dated_outside_period()
    return conditions


def _format_reasons(conditions: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *[F.when(condition, reason) for reason, condition in conditions.items()]
    )
