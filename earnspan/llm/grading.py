"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

All grades share one weight vector over hashed text features, which gives each document a latent
quality score ``s``. Ordered thresholds divide that scale into grades:
P(grade > k) = sigmoid(s - threshold[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.llm.batches import concat_ranges, apply_text_udf
from earnspan.llm.frames import sample_labelled_documents
from earnspan.llm.words import mix64, split_words

NUM_BUCKETS = 2**16

_FEATURE_DTYPE = np.dtype([("bucket", "<u2"), ("value", "<f4")])
_EXAMPLES_PER_BATCH = 512

# A word's shape is its first byte, last byte and length, capped at this value. Lowercase letters,
# uppercase letters, digits and non-ASCII bytes each collapse to a single character class.
_MAX_SHAPE_LENGTH = 12
_SHAPE_OF_BYTE = np.arange(256)
for _first, _last in ("az", "AZ", "09", "\x80\xff"):
    _SHAPE_OF_BYTE[ord(_first) : ord(_last) + 1] = ord(_first)
_REPEAT_WINDOW = 4
_REPEAT_LEVELS = 20


class GradeModel(NamedTuple):
    """A fitted model: training grades (ascending), thresholds between them and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 8000,
    penalty: float = 0.1,
) -> GradeModel:
    """Fit the model to ``ratings`` (``doc_id``, integer ``grade``; higher is better).

    Spark samples at most ``max_examples`` rated documents and computes their features; only those
    are collected for the optimizer. ``penalty`` is the ridge penalty on the weights. Null ratings
    and duplicate rows are dropped. With fewer than two distinct grades there is nothing to fit,
    and the model has no thresholds.
    """
    features = apply_text_udf(_pack_features, "packed binary")["packed"]
    sample_df = sample_labelled_documents(docs, ratings, "grade", max_examples)
    examples = sorted(
        sample_df.select("doc_id", "label", features.alias("features")).collect()
    )
    grades, ranks = np.unique(
        [example.label for example in examples], return_inverse=True
    )
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(NUM_BUCKETS))

    batches = []
    for start in range(0, len(examples), _EXAMPLES_PER_BATCH):
        batch_slice = slice(start, start + _EXAMPLES_PER_BATCH)
        vectors = [
            np.frombuffer(example.features, _FEATURE_DTYPE)
            for example in examples[batch_slice]
        ]
        batches.append(
            (
                np.concatenate(vectors),
                np.array([len(vector) for vector in vectors]),
                ranks[batch_slice],
            )
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:NUM_BUCKETS]
        steps = params[NUM_BUCKETS:]
        total_loss = penalty * np.square(weights).sum() / 2
        gradient = np.append(penalty * weights, np.zeros(len(steps)))
        for entries, sizes, batch_ranks in batches:
            rows = np.repeat(np.arange(len(sizes)), sizes)
            buckets = entries["bucket"].astype(int)
            latent = np.bincount(rows, weights[buckets] * entries["value"], len(sizes))
            loss, grad_latent, grad_steps = cumulative_logit_loss(
                latent, steps, batch_ranks
            )
            gradient[:NUM_BUCKETS] += np.bincount(
                buckets, grad_latent[rows] * entries["value"], NUM_BUCKETS
            )
            gradient[NUM_BUCKETS:] += grad_steps
            total_loss += loss
        return total_loss, gradient

    best_params = _minimize_lbfgs(objective, np.zeros(NUM_BUCKETS + len(grades) - 1))
    return GradeModel(
        grades,
        _steps_to_thresholds(best_params[NUM_BUCKETS:]),
        best_params[:NUM_BUCKETS],
    )


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    The tail probability is P(grade >= ``min_grade``), and a document is kept if it is at least
    ``min_probability``. Texts are never truncated, and duplicate rows get identical results. A
    text that is null or has no words gets probability 0 and the lowest grade. A model fitted on
    no ratings predicts a null grade and keeps every text that has words.
    """
    graded_df = docs.select("doc_id", _predict_grade(model, min_grade).alias("grade"))
    meets_threshold = F.col("grade.tail_probability") >= min_probability
    return graded_df.select("doc_id", "grade.*", meets_threshold.alias("kept"))


def filter_by_grade(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that `grade_documents` marks as ``kept``."""
    return docs.filter(
        _predict_grade(model, min_grade)["tail_probability"] >= min_probability
    )


def _predict_grade(model: GradeModel, min_grade: int) -> Column:
    def predict(texts: pa.Array) -> tuple:
        rows, buckets, values = _extract_features(texts)
        has_words = np.bincount(rows, minlength=len(texts)) > 0
        if not len(model.grades):
            return [None] * len(texts), has_words.astype(float)
        latent = np.bincount(rows, model.weights[buckets] * values, len(texts))
        prob_above = _sigmoid(latent[:, None] - model.thresholds) * has_words[:, None]
        tail_probs = np.column_stack([has_words, prob_above, np.zeros(len(texts))])
        expected_grades = model.grades[0] + (prob_above * np.diff(model.grades)).sum(
            axis=1
        )
        return expected_grades, tail_probs[:, np.searchsorted(model.grades, min_grade)]

    return apply_text_udf(predict, "expected_grade double, tail_probability double")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as arrays of row indices, buckets and values.

    Words and word shapes are weighted by the square root of their relative frequency, which
    normalizes for text length. One binary feature is added for every 5% of the text that is
    repeated.
    """
    words = split_words(texts)
    word_counts = words.counts()
    row_offsets = (words.owners() * NUM_BUCKETS).astype(np.uint32)
    first_class, last_class = (
        _SHAPE_OF_BYTE[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = (
        np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) << 16
        | first_class << 8
        | last_class
    )
    feature_groups = []
    for hashes in (words.hashes, mix64(shapes)):
        keys = row_offsets + (hashes % NUM_BUCKETS).astype(np.uint32)
        keys, key_counts = np.unique(keys, return_counts=True)
        rows, buckets = np.divmod(keys.astype(np.intp), NUM_BUCKETS)
        feature_groups.append((rows, buckets, np.sqrt(key_counts / word_counts[rows])))

    repeat_levels = (
        _REPEAT_LEVELS * words.repeated(_REPEAT_WINDOW) // np.maximum(word_counts, 1)
    )
    buckets = (mix64(concat_ranges(0, repeat_levels)) % NUM_BUCKETS).astype(np.intp)
    feature_groups.append(
        (
            np.repeat(np.arange(len(texts)), repeat_levels),
            buckets,
            np.ones(len(buckets)),
        )
    )
    return tuple(map(np.concatenate, zip(*feature_groups)))


def _pack_features(texts: pa.Array) -> list[list[bytes]]:
    rows, buckets, values = _extract_features(texts)
    entries = np.empty(len(rows), _FEATURE_DTYPE)
    entries["bucket"], entries["value"] = buckets, values
    end_offsets = np.cumsum(np.bincount(rows, minlength=len(texts)))
    vectors = np.split(entries[np.argsort(rows, kind="stable")], end_offsets[:-1])
    return [[vector.tobytes() for vector in vectors]]


def cumulative_logit_loss(
    latent: np.ndarray, steps: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the grade ranks and its gradients.

    The gradients are with respect to ``latent`` and ``steps``, in that order.
    """
    cutpoints = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    lower = cutpoints[ranks] - latent
    upper = cutpoints[ranks + 1] - latent
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
    grad_lower = _sigmoid(lower) - 1 + 1 / gap_factor
    grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
        ranks + 1, grad_upper, len(cutpoints)
    )
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
        [[1], _sigmoid(steps[1:])]
    )
    return loss.sum(), -grad_upper - grad_lower, grad_steps


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Build ascending thresholds: the first is unconstrained, the rest add softplus increments."""
    return np.cumsum(np.concatenate([steps[:1], np.logaddexp(0, steps[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    scale = 1 / max(1.0, np.linalg.norm(gradient))
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta

        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + direction, trial
        if improvement <= tolerance * loss or direction @ grad_delta <= 0:
            break
        history.append((direction, grad_delta))
        scale = direction @ grad_delta / (grad_delta @ grad_delta)
    return params
