"""Tests for the ordinal quality classifier."""

import random

import numpy as np
import pytest

from earnspan.llm.grading import (
    cumulative_logit_loss,
    fit_grade_model,
    grade_documents,
    filter_by_grade,
)
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df

GRADES = (1, 2, 4, 5)
RATINGS_SCHEMA = "doc_id long, grade int"


def rated_text(doc_id):
    """Generate deliberately corrupted text, with more noise for lower grades."""
    rng = random.Random(doc_id)
    noise_rate = (0.9, 0.5, 0.2, 0.0)[doc_id % 4]
    return " ".join(
        word + "##" * (rng.random() < noise_rate)
        for word in generate_text(rng, 200).split()
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, make_document_rows(map(rated_text, range(400))) + make_edge_case_rows()
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    ratings = [(n, GRADES[n % 4]) for n in range(300)] + [
        (0, 1),
        (None, 5),
        (301, None),
        (9000, 5),
    ]
    return fit_grade_model(
        docs, make_df(spark, RATINGS_SCHEMA, ratings), max_examples=250
    )


def test_predicts_grades_for_held_out_documents(docs, model):
    assert model.grades.tolist() == list(GRADES)
    assert (np.diff(model.thresholds) > 0).all()
    held_out = grade_documents(docs, model, min_grade=4).collect()[300:400]
    assert (
        np.mean([abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in held_out])
        < 0.2
    )
    assert all(row.kept == (GRADES[row.doc_id % 4] >= 4) for row in held_out)


def test_grades_edge_case_rows_and_rejects_only_blank_text(spark, model):
    edge_case_df = documents(spark, make_edge_case_rows())
    graded = grade_documents(edge_case_df, model, min_grade=2).collect()
    assert [row.kept for row in graded] == [False] * 3 + [True] * 5 + [False]
    assert graded[0][1:3] == (1.0, 0.0)
    assert graded[4] == graded[5]
    filtered_df = filter_by_grade(edge_case_df, model, min_grade=2)
    assert (filtered_df.columns, filtered_df.count()) == (edge_case_df.columns, 5)


def test_model_without_ratings_accepts_non_blank_documents(spark, docs):
    empty_model = fit_grade_model(
        documents(spark, []), make_df(spark, RATINGS_SCHEMA, [])
    )
    assert grade_documents(docs, empty_model, 1).first() == (0, None, 1.0, True)
    assert grade_documents(documents(spark, []), empty_model, 1).count() == 0


def test_gradients_match_finite_differences():
    point = np.random.default_rng(0).normal(size=11)
    ranks = np.arange(8) % 4
    loss, *gradients = cumulative_logit_loss(point[:8], point[8:], ranks)
    perturbed_losses = [
        cumulative_logit_loss(p[:8], p[8:], ranks)[0] for p in point + 1e-6 * np.eye(11)
    ]
    assert np.concatenate(gradients) == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )
