"""Find nearest neighbours by cosine similarity with a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. A
tile's integer matrix product estimates every cosine within a known error bound. Only pairs that
the bound cannot prune are rescored in double precision, so no true neighbour is missed. Each tile
emits its top ``k`` neighbours per query, and the results are merged with heaps.

Query blocks are processed sequentially and each result is materialized. Shuffle size therefore
stays at about twice the candidate data regardless of the number of queries, and losing an executor
requires recomputing only one query block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from earnspan.llm.frames import stored, materialize_sequentially

_LEVELS = 127
# Tolerance for rounding error in the single-precision estimates.
_ROUNDING = 1e-5
# Tiles are multiplied in batches of this shape so that they fit in the CPU cache.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 4096
_VALUES_AT_ONCE = 2**21
_ROWS_PER_BATCH = 8192


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, *, block_values: int = 2**22
) -> DataFrame:
    """Return each query's ``k`` nearest candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Candidates with the query's own id or a different
    dimension are excluded. Ties are broken by the smaller id. Rows with a null id are dropped, as
    are vectors that are null, empty, all zero or contain a null or non-finite component. Rows are
    deduplicated by id, keeping the minimum embedding. The result is empty if either input is empty.
    Each block holds about ``block_values`` components, which limits the size of a task.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    queries, n_query_blocks = _filter_valid_vectors(queries, block_values)
    candidates, n_candidate_blocks = _filter_valid_vectors(candidates, block_values)
    n_tiles = max(
        n_candidate_blocks, 2 * candidates.sparkSession.sparkContext.defaultParallelism
    )
    candidates = candidates.withColumn("tile", _block(n_tiles))
    block_results = (
        _search_block(
            queries.filter(_block(n_query_blocks) == block), candidates, n_tiles, k
        )
        for block in range(n_query_blocks)
    )
    return materialize_sequentially(block_results, "neighbours")


def _filter_valid_vectors(
    vectors: DataFrame, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their ``dimensions``, and the block count."""

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = stored(
        vectors.filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding")),
        "vectors",
    )
    return valid_vectors, math.ceil(
        (valid_vectors.agg(F.sum("dimensions")).first()[0] or 1) / block_values
    )


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _search_block(
    queries: DataFrame, candidates: DataFrame, n_tiles: int, k: int
) -> DataFrame:
    """Find the neighbours for one query block by replicating it to every candidate block."""
    return (
        queries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .groupBy("dimensions", "tile")
        .cogroup(candidates.groupBy("dimensions", "tile"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_ids array<long>, scores array<double>",
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


class _VectorBatch:
    """A batch of same-dimension vectors with their ids, values and quantised representation."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids = ids
        self.values = values
        self.quantised = quantise(values)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_batches = [
        (
            query_slice,
            _VectorBatch(
                query_ids[query_slice], _to_scaled_matrix(queries[query_slice])
            ),
        )
        for query_slice in _iter_slices(len(queries), _QUERIES_AT_ONCE)
    ]
    ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), -np.inf)
    for candidate_slice in _iter_slices(len(candidates), _CANDIDATES_AT_ONCE):
        candidate_batch = _VectorBatch(
            *_drop_excess_duplicates(candidates[candidate_slice], k + 1)
        )
        for rows, query_batch in query_batches:
            ids[rows], scores[rows] = _update_top_k(
                ids[rows], scores[rows], query_batch, candidate_batch
            )

    has_neighbour = np.isfinite(scores)
    offsets = lengths_to_offsets(has_neighbour.sum(axis=1))
    list_arrays = [
        to_list_array(values[has_neighbour], offsets) for values in (ids, scores)
    ]
    return pa.table([query_ids, *list_arrays], ["query_id", "vec_ids", "scores"])


def _update_top_k(
    ids: np.ndarray, scores: np.ndarray, queries: _VectorBatch, candidates: _VectorBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a candidate batch into each query's top-k ids and scores, nearest first."""
    n_queries, k = scores.shape
    rows, columns = _prune_candidate_pairs(queries, candidates, scores[:, -1], k + 1)
    not_self_match = queries.ids[rows] != candidates.ids[columns]
    rows = rows[not_self_match]
    columns = columns[not_self_match]
    ids = np.append(ids, candidates.ids[columns])
    scores = np.append(
        scores, _compute_exact_cosines(queries.values, candidates.values, rows, columns)
    )
    rows = np.append(np.repeat(np.arange(n_queries), k), rows)
    top_k_indices = np.lexsort((ids, -scores, rows))[
        concat_ranges(0, np.bincount(rows)) < k
    ].reshape(-1, k)
    return ids[top_k_indices], scores[top_k_indices]


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _to_scaled_matrix(block: pa.Table) -> np.ndarray:
    """Return the vectors scaled by powers of two, which is exact and keeps squares in range."""
    vectors = (
        pc.list_flatten(block["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(block), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _drop_excess_duplicates(
    block: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, keeping the ``max_copies`` smallest ids per distinct vector.

    Identical vectors tie on score, so those with larger ids can never appear in the results.
    """
    ids = block["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(block)
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, counts = np.unique(
        vector_bytes, return_inverse=True, return_counts=True
    )
    keep_indices = np.lexsort((ids, group_ids))[concat_ranges(0, counts) < max_copies]
    return ids[keep_indices], vectors[keep_indices]


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise the vectors and return their int8 codes, scales and quantisation error norms."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / _LEVELS
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return codes, scales.astype(np.float32), errors.astype(np.float32)


def estimate_cosines(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise cosine estimates for two `quantise` results, and an error bound per row."""
    (left_codes, left_scales, left_errors), (
        right_codes,
        right_scales,
        right_errors,
    ) = (left, right)
    # BLAS has no integer matmul, so use a float type that represents every possible sum exactly.
    dtype = np.float32 if left_codes.shape[1] * _LEVELS**2 < 2**24 else np.float64
    estimates = left_codes.astype(dtype) @ right_codes.astype(dtype).T
    estimates *= left_scales[:, None]
    estimates *= right_scales
    return estimates, left_errors + (1 + left_errors) * right_errors.max() + _ROUNDING


def _prune_candidate_pairs(
    queries: _VectorBatch, candidates: _VectorBatch, thresholds: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that could reach the query's threshold.

    A query with no threshold yet uses a lower bound on the ``top_n``-th best score in this batch.
    """
    estimates, error_bounds = estimate_cosines(queries.quantised, candidates.quantised)
    if np.isinf(thresholds).any() and len(candidates.ids) >= top_n:
        thresholds = np.maximum(
            thresholds,
            np.partition(estimates, -top_n, axis=1)[:, -top_n] - error_bounds,
        )
    min_estimates = (thresholds - error_bounds).astype(estimates.dtype)
    return np.divmod(
        np.flatnonzero(estimates >= min_estimates[:, None]), len(candidates.ids)
    )


def _compute_exact_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute cosines pair by pair, so identical vectors get identical scores in every tile."""
    scores = np.empty(len(rows))
    for pair_slice in _iter_slices(len(rows), max(1, _VALUES_AT_ONCE // left.shape[1])):
        a = left[rows[pair_slice]]
        b = right[columns[pair_slice]]
        scores[pair_slice] = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    return scores


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results by streaming them through a heap of size ``k``."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    rows = (row for batch in batches for row in batch.to_pylist())
    results: list[tuple] = []
    for query_id, tiles in groupby(rows, itemgetter("query_id")):
        candidates = (
            pair for tile in tiles for pair in zip(tile["vec_ids"], tile["scores"])
        )
        nearest = heapq.nsmallest(k, candidates, key=lambda pair: (-pair[1], pair[0]))
        results += [(query_id, rank, *pair) for rank, pair in enumerate(nearest, 1)]
        if len(results) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*results)), schema=schema)
            results = []
    if results:
        yield pa.record_batch(list(zip(*results)), schema=schema)
