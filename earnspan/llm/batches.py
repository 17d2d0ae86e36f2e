"""Process Arrow batches in slices to bound memory usage within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row ranges of about ``slice_bytes`` each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def apply_text_udf(compute: Callable[[pa.Array], Sequence], schema_ddl: str) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF, treating nulls as empty strings.

    ``compute`` takes a slice of texts and returns one array per field in ``schema_ddl``.
    """
    schema = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_slice(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(texts), arrow_fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(texts):
        results = pa.concat_arrays(
            [process_slice(texts[rows]) for rows in iter_text_slices(texts)]
        )
        release_freed_memory()
        return results

    return F.arrow_udf(process_batch, schema)(F.coalesce("text", F.lit("")))


def release_freed_memory() -> None:
    """Release unused memory to the OS, so a reused worker does not retain its peak in later jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between offsets. Segments may be empty, and hash sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
