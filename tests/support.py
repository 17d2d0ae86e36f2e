"""Helpers to build small tables and to compare Spark's results with DuckDB's."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnspan.sources.billing import Billing
from earnspan.sources.schemas import BILLING_TABLES, SCHEMAS
from earnspan.sources.tables import Table

Record = Mapping[str, Any]

# Plan queries as if tables were too large to broadcast or to fit in one shuffle partition.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# One valid parent row for each default foreign key in `invoice`.
VALID_PARENT_TABLES = {
    "subscriptions": [
        {"subscription_id": "sub", "school_id": "scl", "status": "active"}
    ],
    "customers": [{"customer_id": "cus", "country": "Arvenia"}],
    "schools": [{"school_id": "scl", "use_case": "customer_training"}],
    "products": [{"product_id": "prd", "billing_frequency": "monthly"}],
}


def make_arrow_table(table: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(list(records), schema=to_arrow_schema(SCHEMAS[table]))


def write_sources(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``"id int, day date"``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(
    spark: SparkSession, table: str, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table])


def make_billing(spark: SparkSession, **tables: Iterable[Record]) -> Billing:
    """Build staged billing tables from records. Omitted tables are empty."""
    return Billing.from_raw(
        {
            table: make_raw_df(spark, table, tables.get(table, ()))
            for table in BILLING_TABLES
        }
    )


def invoice(
    start: str | None, end: str | None, amount: str | None, **others: Any
) -> Record:
    """Build a raw invoice dated ``start`` with default ids; ``others`` overrides any field."""
    return {
        "invoice_id": "inv",
        "customer_id": "cus",
        "subscription_id": "sub",
        "product_id": "prd",
        "invoice_date": start,
        "billing_start_date": start,
        "billing_end_date": end,
        "amount_usd": amount,
        **others,
    }


def change(
    change_id: int,
    changed_at: str,
    change_type: str,
    values: Record,
    received_at: str = "",
) -> Record:
    """Build a change log record. ``received_at`` defaults to ``changed_at``."""
    return {
        **values,
        "change_id": change_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "received_at": datetime.fromisoformat(received_at or changed_at),
        "change_type": change_type,
    }


def make_file_lines(file_name: str, lines: Iterable[str]) -> list[Record]:
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by value with nulls first."""
    rows = zip(
        *[column.to_pylist() for column in _to_arrow(result).columns], strict=True
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    tables = _to_arrow(actual), _to_arrow(expected)
    left, right = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert left == right, f"columns {left} differ from {right}"
    left, right = map(rows_of, tables)
    mismatches = [
        pair for pair in zip(left, right, strict=False) if not _rows_approx_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(left) == len(right), f"{len(left)} rows in place of {len(right)}"


def crash_before_commit(table: Table) -> AbstractContextManager[None]:
    """Inject and expect a failure after a table's new files are written but before the commit."""
    return _crash_at_commit(table, committed=False)


def crash_after_commit(table: Table) -> AbstractContextManager[None]:
    """Inject and expect a failure immediately after a commit to the table."""
    return _crash_at_commit(table, committed=True)


@contextmanager
def _crash_at_commit(table: Table, committed: bool) -> Iterator[None]:
    original_commit = Table.commit

    def failing_commit(self: Table, *args: Any) -> None:
        if committed or self.location != table.location:
            original_commit(self, *args)
        if self.location == table.location:
            raise RuntimeError("stopped by the test")

    with patch.object(Table, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which includes AQE changes once an action has run on ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, job: Callable[[], Any]) -> list[Any]:
    """Run a job and return the metrics that the session has recorded for each of its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for info in jobs for stage_id in info.stageIds}
    # Stages may be missing: long-running sessions evict skipped stages from the store first.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark: SparkSession, job: Callable[[], Any]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _rows_approx_equal(actual: Sequence, expected: Sequence) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
