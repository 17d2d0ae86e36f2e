"""Tests for source mixing with Pareto order sampling."""

import random
from collections import Counter, defaultdict

import pytest

from earnspan.llm.mixing import mix_sources, build_mixed_corpus
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import get_physical_plan, rows_of


def test_caps_targets_and_redistributes_excess_by_weight(spark):
    sizes = {"B": 10, "a": 100, "é": 490, None: 400}
    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes.items())
    ]
    mixed_df = mix_sources(documents(spark, rows), [5, 2, 1])
    # "B" is capped at 30; the remaining 970 words are split 2 : 1 : 5.
    assert rows_of(mixed_df) == [
        (0, 10, 10, 30.0, 30, 3),
        (1, 100, 100, 242.5, 200, 2),
        (2, 490, 490, 121.25, 0, 0),
        (3, 400, 400, 606.25, 800, 2),
    ]
    assert "Python" not in get_physical_plan(mixed_df)


def test_sampling_approximates_targets_and_favours_longer_documents(
    spark, as_on_a_cluster
):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.choice([2, 60]), "en", rng.choice("abccccd"))
        for n in range(4000)
    ]
    docs = documents(spark, rows)
    mixed_rows = rows_of(mix_sources(docs, [5, 2, 1]))
    sampled_words = Counter()
    targets = {}
    copy_counts = defaultdict(list)
    for (_, size, _, target, words, copies), (*_, source) in zip(mixed_rows, rows):
        sampled_words[source] += words
        targets[source] = target
        copy_counts[source, size].append(copies)
    assert all(abs(sampled_words[source] - targets[source]) <= 30 for source in "abcd")
    assert sum(copy_counts["c", 60]) / sum(copy_counts["c", 2]) == pytest.approx(
        66 / 18, rel=0.35
    )

    doc_counts = Counter(
        build_mixed_corpus(docs.repartition(5), [5, 2, 1]).toPandas().doc_id
    )
    assert doc_counts == +Counter({row[0]: row[5] for row in mixed_rows})


def test_preserves_columns_and_drops_blank_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    upsampled_df = build_mixed_corpus(docs, [1], budget=5)
    non_blank_rows = rows_of(docs.where(r"text RLIKE '\\S'"))
    assert upsampled_df.columns == docs.columns
    assert Counter(rows_of(upsampled_df)) == Counter(non_blank_rows * 3)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), [1]).count() == 0
