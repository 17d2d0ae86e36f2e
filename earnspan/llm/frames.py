"""DataFrame utilities shared by several corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnspan.session import session_settings
from earnspan.sources.scratch import materialize, materialized, create_scratch_folder

ROWS_PER_BLOCK = 4096

_BATCH_BYTES = 8 * 2**20


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and read it back."""
    with session_settings(rows.sparkSession, _step_settings(_BATCH_BYTES)):
        return materialize(rows, label)


@contextmanager
def stored_briefly(
    rows: DataFrame, label: str, batch_bytes: int = _BATCH_BYTES
) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `stored`, but only for the duration of a ``with`` block."""
    with session_settings(rows.sparkSession, _step_settings(batch_bytes)):
        with materialized(rows, label) as materialized_df:
            yield materialized_df


def materialize_sequentially(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    """Materialize the union of one or more DataFrames.

    They are written one at a time so that their shuffle files never coexist on disk.
    """
    folder = None
    for index, df in enumerate(dfs):
        folder = folder or create_scratch_folder(df.sparkSession, label)
        with session_settings(df.sparkSession, _step_settings(_BATCH_BYTES)):
            df.write.parquet(f"{folder}/{index}")
    return df.sparkSession.read.schema(df.schema).parquet(
        folder, recursiveFileLookup=True
    )


def _step_settings(batch_bytes: int) -> dict[str, str]:
    return {
        # Shuffle files are no longer needed once a step's output is in shared storage.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Cap the Arrow batch size: rows are whole documents, and both the JVM and the Python
        # worker hold a batch in memory.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors don't need it installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def null_safe_key(col_name: str) -> Column:
    """Build a null-safe join key, so that nulls match each other."""
    return F.struct(F.col(col_name).alias("value"))


def document_key() -> Column:
    """Build a key that distinguishes different texts even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def number_rows(
    rows: DataFrame, key: str, rows_per_key: Column, output_col: str
) -> DataFrame:
    """Number the rows of each non-null ``key`` from 0, in a deterministic pseudorandom order.

    ``rows_per_key`` is the approximate row count of each key. To handle skewed keys of any size,
    rows are hashed into blocks, numbered within each block, and offset by the total size of the
    preceding blocks.
    """
    num_blocks = F.greatest(F.ceil(rows_per_key / ROWS_PER_BLOCK), F.lit(1))
    blocked_df = rows.withColumn("_draw", F.xxhash64(*rows.columns))
    blocked_df = blocked_df.withColumn("_block", F.pmod("_draw", num_blocks))
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("_block"))
    offsets_df = (
        blocked_df.groupBy(key, "_block")
        .count()
        .withColumn("_first", running_total - F.col("count"))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy(key, "_block").orderBy("_draw")) - 1
    )
    return (
        blocked_df.withColumn("_within", index_in_block)
        .join(offsets_df.drop("count").hint("shuffle_hash"), [key, "_block"])
        .select(*rows.columns, (F.col("_first") + F.col("_within")).alias(output_col))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents (``doc_id``, ``label``, ``text``) by hash.

    Duplicate rows and rows with a null id, label or text are dropped. An id with several texts
    uses the lexicographically smallest. An id with several labels appears once per label.
    """
    sampled_labels_df = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    examples_df = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels_df), "doc_id")
    )
    return examples_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
