"""Pack tokenized documents into training sequences using minimum bin slack.

Documents are split only when they exceed the sequence capacity. The packing plan is computed from
the histogram of chunk lengths, which has at most ``capacity`` entries regardless of corpus size.
Spark then assigns the chunks of each length to the slots that the plan reserves for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.llm.batches import lengths_to_offsets, concat_ranges, iter_text_slices
from earnspan.llm.frames import number_rows, broadcast_with_class, stored
from earnspan.llm.tokens import CachingEncoder

_ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 3 * 2**20
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into chunks of at most ``capacity`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, with ``ids`` encoded as
    little-endian uint32. Null or empty text produces only the EOS token. Duplicate rows and rows
    with a null id are processed like any other row.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    encoder = broadcast_with_class(docs.sparkSession, CachingEncoder(tokenizer_file))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                token_ids, offsets = encoder.value.encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], token_ids, doc_lengths, capacity
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = capacity * concat_ranges(0, chunk_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - starts)
    byte_offsets = (_ID_BYTES * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on chunks with a ``length`` column.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length,
    including duplicate rows, are assigned deterministically by hash. Raises ``ValueError`` if a
    length is null, below 1 or above ``capacity``. Empty input gives an empty result.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    # Group all invalid lengths under null to keep the histogram bounded.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    placements = np.array(
        list(_iter_placements(plan_sequences(length_counts, capacity))), np.int64
    )
    columns = dict(
        zip(_PLACEMENT_COLUMNS, placements.reshape(-1, len(_PLACEMENT_COLUMNS)).T)
    )
    plan = chunks.sparkSession.createDataFrame(pa.table(columns))
    plan = plan.select(F.struct("*").alias("_place"))
    counts_array = F.expr(
        f"array({', '.join(f'{length_counts.get(n, 0)}L' for n in range(capacity + 1))})"
    )
    length = F.col("length")
    rank = F.col("_rank")
    placement = F.col("_place")
    ranked_chunks = number_rows(
        chunks, "length", counts_array[length.cast("int")], "_rank"
    )

    join_condition = (
        (length == placement.length)
        & (rank >= placement.first_rank)
        & (rank < placement.end_rank)
    )
    repeat_index = F.call_function(
        "div", rank - placement.first_rank, placement.per_sequence
    )
    slot_index = (rank - placement.first_rank) % placement.per_sequence
    return ranked_chunks.join(F.broadcast(plan), join_condition).select(
        *chunks.columns,
        (placement.first_sequence + repeat_index).alias("sequence_id"),
        (placement.first_offset + slot_index * length).alias("offset"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``lengths`` and ``ids``.

    The concatenated ids are padded to ``capacity`` unless their count is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    n_tokens = F.col("used")
    n_padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * _ID_BYTES
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.call_function("rpad", concatenated_ids, n_padded_bytes, padding).alias(
                "ids"
            ),
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (packing pattern, sequence count) pairs that cover ``length_counts`` exactly.

    Each pattern starts with the longest remaining chunk and is filled as tightly as possible.
    It repeats until too few chunks of one of its lengths remain, which at least halves that
    length's count, so there are at most ``capacity * log(chunk count)`` patterns.
    """
    remaining, plan = Counter(dict(sorted(length_counts.items(), reverse=True))), []
    while remaining := +remaining:
        max_length = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
        plan.append((pattern, repeats))
    return plan


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``target``.

    Uses a bitset in which bit ``s`` is set if the sum ``s`` is reachable. Lengths are added in the
    given order until the target is reachable. The counts are then recovered by backtracking through
    the earlier bitsets, using as few of the later lengths as possible.
    """
    mask = (2 << target) - 1
    reachable = 1
    history = []
    for length, available in length_counts.items():
        if reachable >> target:
            break
        if length <= target:
            history.append((length, reachable))
            for _ in range(min(available, target // length)):
                reachable |= (reachable << length) & mask

    total = reachable.bit_length() - 1
    counts = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            counts[length] += 1
            total -= length
    return counts


def _iter_placements(plan: list[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and its destination for each length in each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * repeats
            yield length, first_rank, assigned_counts[
                length
            ], count, first_sequence, offset
            offset += count * length
        first_sequence += repeats
