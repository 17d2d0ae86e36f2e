"""Publish the slices and the mart for downstream consumers that do not use this library.

Each is published as a plain Parquet directory, partitioned by month, at a stable path, with a view
over it in Spark's catalog. A new copy is written to a staging directory and then swapped in by
renaming. After a backfill, only the affected partitions are copied and swapped, one at a time.
Earlier copies stay in ``superseded/`` until an operator expires them.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.rows import union_all
from earnspan.operators.skew import has_small_input
from earnspan.plans.build import BACKFILLED, MART, SLICES
from earnspan.session import session_settings, run_concurrently
from earnspan.sources.files import Location
from earnspan.sources.tables import COMPRESSION, Table, Warehouse

PUBLISHED_NAMES = {SLICES: "int_invoice_amortized", MART: "mart_mrr_by_use_case"}

# A month is large if it holds at least 1/N of the rows, so at most N months can be large.
_MAX_LARGE_MONTHS = 200
_MONTHS_PER_SCAN = 16
# A task falls back to sorting its rows by month only once it has this many files open.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MONTHS_PER_SCAN + 1)
}


def publish_tables(warehouse: Warehouse) -> None:
    """Publish the slices and mart tables, if they exist. Unchanged tables are not copied."""
    publish_tasks = [
        partial(_publish_table, warehouse, name) for name in PUBLISHED_NAMES
    ]
    with session_settings(warehouse.spark, _CONCURRENT_WRITERS_CONF):
        run_concurrently(warehouse.spark, publish_tasks)


def get_published_location(warehouse: Warehouse, table: str) -> str:
    return f"{warehouse.location}/published/{PUBLISHED_NAMES[table]}"


def _publish_table(warehouse: Warehouse, table: str) -> None:
    spark = warehouse.spark
    stored = warehouse[table]
    name = PUBLISHED_NAMES[table]
    if not stored.exists():
        return
    target = Location(spark, get_published_location(warehouse, table))
    if not _version_marker_path(target, stored.version()).exists():
        root = Location(spark, warehouse.location)
        dir_name = f"{name}-{uuid4().hex}"
        swap = (
            _swap_month_partitions
            if _can_publish_incrementally(stored, target)
            else _swap_table
        )
        swap(stored, root / "drafts" / dir_name, target, root / "superseded" / dir_name)
    path = target.qualified().replace("`", "``")
    columns = ", ".join(stored.read().columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`"
    )


def _can_publish_incrementally(stored: Table, target: Location) -> bool:
    """Return whether ``target`` is exactly one backfill behind and has months outside its range."""
    is_one_backfill_behind = (
        stored.note(BACKFILLED)
        and _version_marker_path(target, stored.version() - 1).exists()
    )
    return bool(is_one_backfill_behind) and _list_month_partitions(
        target
    ) != _list_month_partitions(target, *stored.note(BACKFILLED))


def _swap_table(
    stored: Table, draft: Location, target: Location, superseded: Location
) -> None:
    _write_by_month(stored.read(), draft)
    _version_marker_path(draft, stored.version()).create_text("")
    if target.exists():
        target.move_to(superseded)
    draft.move_to(target)


def _swap_month_partitions(
    stored: Table, draft: Location, target: Location, superseded: Location
) -> None:
    """Replace the backfilled month partitions in ``target``.

    The version marker is written last, so an interrupted swap is retried on the next run.
    """
    start_month, end_month = stored.note(BACKFILLED)
    _write_by_month(
        stored.read_last_written().filter(
            F.col("month").between(start_month, end_month)
        ),
        draft,
    )
    for partition in sorted(
        {
            *_list_month_partitions(target, start_month, end_month),
            *_list_month_partitions(draft),
        }
    ):
        for source, destination in (target, superseded), (draft, target):
            if (source / partition).exists():
                (source / partition).move_to(destination / partition)
    _version_marker_path(target, stored.version()).create_text("")


def _write_by_month(df: DataFrame, directory: Location) -> None:
    # A partitioned write of an empty DataFrame would leave no file to infer the schema from.
    partition_cols = [] if df.isEmpty() else ["month"]
    writer = _repartition_for_monthly_write(df).write.partitionBy(*partition_cols)
    writer.parquet(str(directory), compression=COMPRESSION)


def _repartition_for_monthly_write(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for a write partitioned by month.

    A shuffled or spilled slice takes several times its stored size, so large months are written
    without a shuffle, a few per scan. Only small months, such as those from far-future end dates,
    are rebalanced; otherwise every task would write a tiny file to each of them.
    """
    if has_small_input(df):
        return df.hint("rebalance", "month")
    month = F.unix_date("month")
    month_counts = df.filter(month.isNotNull()).groupBy(month).count()
    is_large = F.col("count") * _MAX_LARGE_MONTHS >= df.count()
    large_months = sorted(
        epoch_day for epoch_day, _ in month_counts.filter(is_large).collect()
    )
    large_month_dfs = [
        df.filter(month.isin(large_months[start : start + _MONTHS_PER_SCAN]))
        for start in range(0, len(large_months), _MONTHS_PER_SCAN)
    ]
    small_months_df = df.filter(month.isNull() | ~month.isin(large_months))
    return union_all([small_months_df.hint("rebalance", "month"), *large_month_dfs])


def _list_month_partitions(
    directory: Location, start_month: str = "0000-01-01", end_month: str = "9999-12-01"
) -> list[str]:
    """List the partition names from ``start_month`` to ``end_month``, inclusive."""
    return [
        name
        for name in directory.child_names()
        if f"month={start_month}" <= name <= f"month={end_month}"
    ]


def _version_marker_path(directory: Location, version: int) -> Location:
    return directory / f"_version_{version}"
