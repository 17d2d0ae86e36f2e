"""Shared helpers for streaming jobs.

Each job takes a streaming DataFrame and a warehouse and returns a writer with no trigger set. The
checkpoint is stored in the same warehouse as the outputs. After an interruption, Spark replays the
last batch with the same ID. Each table records its last committed batch ID, which gives
exactly-once results. There are no watermarks, so late data always updates revenue.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from earnspan.sources.schemas import SCHEMAS
from earnspan.sources.tables import Table, Warehouse


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``batch_fn`` with each micro-batch and its ID."""
    checkpoint_dir = f"{warehouse.location}/checkpoints/{name}"
    return stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", checkpoint_dir
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return ``True`` if this batch has not yet been committed to ``table``.

    Only the last batch can be replayed. An earlier ID means the checkpoint was reset, and raises
    an error because skipping those batches would silently lose data.
    """
    last_batch_id = table.note("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(f"{table.location} is ahead of its stream's checkpoint")
    return batch_id > last_batch_id


def append_once(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], batch_id: int
) -> None:
    """Append a batch idempotently, skipping any table that has already committed it."""
    for name, df in tables.items():
        if is_new_batch(warehouse[name], batch_id):
            warehouse[name].append(df, batch=batch_id)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_at_interval(writer: DataStreamWriter, interval: str) -> None:
    """Poll for new files at a trigger interval such as ``"1 minute"`` until the job is stopped."""
    writer.trigger(processingTime=interval).start().awaitTermination()
