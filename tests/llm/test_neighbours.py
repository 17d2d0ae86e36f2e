"""Tests comparing the block matrix join with brute-force nearest neighbour search."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from earnspan.llm import neighbours
from earnspan.llm.neighbours import estimate_cosines, find_nearest_neighbours, quantise
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_cosine_similarities(left, right):
    norm_products = np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(
        right, axis=1
    )
    return (left[:, None] * right).sum(axis=2) / norm_products


@pytest.mark.parametrize("dimensions", [1, 16, 1500])
def test_cosine_bounds_are_valid_and_tight(dimensions):
    left, right = np.random.default_rng(0).standard_t(5, (2, 60, dimensions))
    estimates, margins = estimate_cosines(quantise(left), quantise(right))
    lower = estimates - margins[:, None]
    upper = estimates + margins[:, None]
    assert (lower <= compute_cosine_similarities(left, right)).all() and (
        compute_cosine_similarities(left, right) <= upper
    ).all()
    assert np.median(upper - lower) < 0.1


def test_full_recall_across_tiles_with_duplicate_vectors(spark):
    matrix = (
        np.random.default_rng(1).normal(size=(600, 16)).astype(np.float32).astype(float)
    )
    matrix[::3] = matrix[0]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    )
    actual = rows_of(
        find_nearest_neighbours(
            vectors.filter("vec_id % 2 = 0"), vectors, block_values=2000
        )
    )

    scores = compute_cosine_similarities(matrix, matrix) - 9 * np.eye(600)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    expected = [
        (q, rank, v) for q in range(0, 600, 2) for rank, v in enumerate(top_k[q], 1)
    ]
    assert [row[:3] for row in actual] == expected
    expected_scores = [scores[q, v] for q, _, v in expected]
    assert [row[3] for row in actual] == pytest.approx(expected_scores, abs=1e-14)


def test_full_recall_with_multiple_batches_per_tile(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 8))
    # These vectors are too close together to distinguish after int8 quantisation.
    matrix[::4] = matrix[0] + 1e-3 * rng.normal(size=(750, 8))
    matrix = matrix.astype(np.float32).astype(float)
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    with patch.multiple(neighbours, _QUERIES_AT_ONCE=7, _CANDIDATES_AT_ONCE=20):
        actual = rows_of(
            find_nearest_neighbours(vectors.filter("vec_id < 60"), vectors, k=3)
        )

    scores = compute_cosine_similarities(matrix[:60], matrix) - 9 * np.eye(60, 3000)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert [row[2] for row in actual] == top_k.ravel().tolist()


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-3e38, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_df(
        spark, VECTORS_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    assert rows_of(find_nearest_neighbours(vectors, vectors)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]
    assert (
        find_nearest_neighbours(vectors, make_df(spark, VECTORS_SCHEMA, [])).count()
        == 0
    )
    assert (
        find_nearest_neighbours(make_df(spark, VECTORS_SCHEMA, []), vectors).count()
        == 0
    )
