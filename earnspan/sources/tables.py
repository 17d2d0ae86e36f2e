"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before writing the new data, so an interrupted
job loses both. Instead, each write goes to a new folder and then adds a small commit file that
lists the table's folders::

    <table>/data/<id>/part-*.parquet
    <table>/commits/0000000002.json

Tables that are queried or updated by key are hash-bucketed into ``data/<id>/bucket=<n>`` folders,
so a batch reads and rewrites only the buckets that contain its keys.

Uncommitted folders are never read. This module never deletes data: `Table.unused_folders` lists
the folders an operator may clean up. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnspan.operators.rows import union_all
from earnspan.session import run_concurrently
from earnspan.sources.files import Location
from earnspan.sources.scratch import create_scratch_folder

# Session config key for the number of buckets in a new bucketed table.
BUCKETS_CONF_KEY = "spark.earnspan.buckets"
# Tables are mostly IDs and high-precision decimals, which are about twice as large with Snappy.
COMPRESSION = "zstd"

_DEFAULT_BUCKETS = "16"
_ALL_ROWS_PREDICATE = "true"


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write. ``folders`` maps each folder to its live-row predicate."""

    version: int
    schema: dict[str, Any]
    folders: dict[str, str]
    notes: dict[str, Any]
    bucketing: tuple[str, int] | None = None


class Table:
    """A versioned Parquet table at a storage location.

    Every write accepts ``notes``, metadata that is committed atomically with the data and replaced
    by the next write. Jobs use it to track their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bucketing: tuple[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._first_bucketing = bucketing

    def version(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous, so use binary search."""
        low, high = 0, 1
        while self._record(high).exists():
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            low, high = (mid, high) if self._record(mid).exists() else (low, mid)
        return low

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the table does not exist yet."""
        version = self.version()
        return self._commit(version) if version else None

    def exists(self) -> bool:
        return self._record(1).exists()

    def note(self, name: str, default: Any = None) -> Any:
        commit = self.last_commit()
        return commit.notes.get(name, default) if commit else default

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._existing_commit()
        return self._rows(StructType.fromJson(commit.schema), commit.folders)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in ``keys_df`` hash to (bucket pruning)."""
        commit = self._existing_commit()
        return self._rows(
            StructType.fromJson(commit.schema), self._folders_near(keys_df, commit)
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest commit, without scanning older files."""
        return self.read_written_after(self.version() - 1)

    def read_written_after(self, version: int) -> DataFrame:
        """Read the rows added or rewritten after ``version``, without scanning older files."""
        commit = self._existing_commit()
        existing = self._commit(version).folders if version else {}
        added = {
            folder: pred
            for folder, pred in commit.folders.items()
            if folder not in existing
        }
        return self._rows(StructType.fromJson(commit.schema), added)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``."""
        self.commit(df.schema, self.write_folders(df), notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df``, creating the table if it does not exist."""
        existing = self._folders_to_extend(df)
        self.commit(df.schema, existing | self.write_folders(df), notes)

    def upsert(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Rewrite the affected buckets by applying ``merge_fn`` to their existing and new rows."""
        folders = self._folders_to_extend(df)
        affected = self._folders_near(df, self.last_commit()) if folders else {}
        retained = {
            folder: pred for folder, pred in folders.items() if folder not in affected
        }
        merged_df = merge_fn(df.unionByName(self._rows(df.schema, affected)))
        self.commit(df.schema, retained | self.write_folders(merged_df), notes)

    def replace_where(self, condition: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the rows matching a SQL condition with the matching rows from ``df``.

        Existing data files are neither read nor rewritten. Returns the newly written rows.
        """
        exclusion = f"({condition}) IS NOT TRUE"
        retained = {
            folder: pred if exclusion in pred else f"{pred} AND {exclusion}"
            for folder, pred in self._folders_to_extend(df).items()
        }
        added = self.write_folders(df.filter(condition))
        self.commit(df.schema, retained | added, notes)
        return self._rows(df.schema, added)

    def compact(self) -> None:
        """Compact the small files from repeated appends into one folder of well-sized files."""
        self.replace(self.read().hint("rebalance"), **self.last_commit().notes)

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, including any still being written."""
        commit = self.last_commit()
        names = Location(self.spark, f"{self.location}/data").child_names()
        referenced = {
            folder.split("/")[1] for folder in (commit.folders if commit else ())
        }
        return [
            f"{self.location}/data/{name}" for name in names if name not in referenced
        ]

    def write_folders(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to new folders, which are not visible to readers until committed."""
        folder = f"data/{uuid4().hex}"
        bucketing = self._bucketing(self.last_commit())
        path = f"{self.location}/{folder}"
        if bucketing is None:
            df.write.parquet(path, compression=COMPRESSION)
            return {folder: _ALL_ROWS_PREDICATE}
        bucketed_df = df.withColumn("bucket", _bucket_id(*bucketing)).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", bucketing[0])
        sorted_df.write.partitionBy("bucket").parquet(path, compression=COMPRESSION)
        names = Location(self.spark, path).child_names()
        return {
            f"{folder}/{name}": _ALL_ROWS_PREDICATE
            for name in names
            if name.startswith("bucket=")
        }

    def commit(
        self, schema: StructType, folders: dict[str, str], notes: dict[str, Any]
    ) -> None:
        """Commit a new table version consisting of the given folders."""
        previous = self.last_commit()
        version = previous.version + 1 if previous else 1
        commit = Commit(
            version, schema.jsonValue(), folders, notes, self._bucketing(previous)
        )
        self._record(version).create_text(json.dumps(asdict(commit)))

    def _record(self, version: int) -> Location:
        return Location(self.spark, f"{self.location}/commits/{version:010d}.json")

    def _commit(self, version: int) -> Commit:
        return Commit(**json.loads(self._record(version).read_text()))

    def _existing_commit(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"no finished table at {self.location}")
        return commit

    def _bucketing(self, last_commit: Commit | None) -> tuple[str, int] | None:
        return last_commit.bucketing if last_commit else self._first_bucketing

    def _rows(self, schema: StructType, folders: Mapping[str, str]) -> DataFrame:
        paths_by_predicate = defaultdict(list)
        for folder, pred in folders.items():
            paths_by_predicate[pred].append(f"{self.location}/{folder}")
        reader = self.spark.read.schema(schema)
        dfs = [
            reader.parquet(*paths).filter(pred)
            for pred, paths in paths_by_predicate.items()
        ]
        return union_all(dfs or [reader.parquet()])

    def _folders_near(self, keys_df: DataFrame, commit: Commit) -> dict[str, str]:
        if commit.bucketing is None:
            return commit.folders
        bucket_ids = keys_df.select(_bucket_id(*commit.bucketing)).distinct().collect()
        buckets = {f"bucket={bucket_id}" for (bucket_id,) in bucket_ids}
        return {
            name: pred
            for name, pred in commit.folders.items()
            if name.split("/")[2] in buckets
        }

    def _folders_to_extend(self, df: DataFrame) -> dict[str, str]:
        last_commit = self.last_commit()
        if last_commit is None:
            return {}
        table_schema = StructType.fromJson(last_commit.schema).simpleString()
        incoming_schema = df.schema.simpleString()
        if incoming_schema != table_schema:
            raise ValueError(
                f"{self.location} holds {table_schema}, not {incoming_schema}"
            )
        return last_commit.folders


def _bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


class Warehouse:
    """A collection of tables under a root folder, with one subfolder per table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def bucketed(self, name: str, key: str) -> Table:
        """Return a table that is bucketed by ``key`` when first written."""
        num_buckets = int(self.spark.conf.get(BUCKETS_CONF_KEY, _DEFAULT_BUCKETS))
        return Table(self.spark, f"{self.location}/{name}", (key, num_buckets))

    def section(self, name: str) -> Warehouse:
        """Return a nested warehouse for a group of related tables."""
        return Warehouse(self.spark, f"{self.location}/{name}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently, committing only after all writes succeed."""
        writes = [partial(self[name].write_folders, df) for name, df in tables.items()]
        for name, folders in zip(
            tables, run_concurrently(self.spark, writes), strict=True
        ):
            self[name].commit(tables[name].schema, folders, {})
