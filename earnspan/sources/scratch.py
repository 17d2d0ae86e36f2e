"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there instead of cached on executors, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from earnspan.sources.files import TemporaryFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder that exists for the lifetime of the application."""
    return str(_create_temporary_folder(spark, label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to Parquet and read them back to truncate lineage and get accurate size stats."""
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, label)
    )


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams do not accumulate files."""
    folder = _create_temporary_folder(rows.sparkSession, label)
    try:
        yield _materialize_to_parquet(rows, str(folder))
    finally:
        folder.remove()


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_scratch_root(spark), f"earnspan-{label}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earnspan-"))
    return sc.getCheckpointDir()
