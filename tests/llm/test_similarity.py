"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earnspan.llm.components import label_components
from earnspan.llm.shingles import get_size_bands, partition_sets, build_shingle_sets
from earnspan.llm.similarity import drop_near_duplicates, find_similarity_groups
from tests.llm.corpus import (
    VOCABULARY,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, rows_of


def group_near_duplicates_brute_force(rows, width, percent):
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    member_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    min_ids = [min(group, default=None) for group in member_ids]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def generate_near_duplicates(rng):
    """Repeatedly mutate texts of varying length so that many pairs fall near a threshold."""
    texts = ["One two", "one TWO", "one", "É a b", "é a b"]
    for size, n_variants in (
        (8, 10),
        (12, 20),
        (28, 40),
        (60, 60),
        (88, 200),
        (130, 60),
        (400, 40),
    ):
        variants = [generate_text(rng, size).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 40)):
                pos = rng.choice([0, len(words), rng.randrange(len(words))])
                words[pos : pos + rng.randint(0, 1)] = rng.sample(
                    VOCABULARY, rng.randint(0, 3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_match_brute_force(spark, width, percent):
    rows = (
        make_document_rows(generate_near_duplicates(random.Random(width)))
        + make_edge_case_rows()
    )
    groups = find_similarity_groups(
        documents(spark, rows), width, percent / 100, block_shingles=8000
    )
    expected = group_near_duplicates_brute_force(rows, width, percent)
    assert Counter(row[:3] for row in groups.collect()) == Counter(expected)
    assert 30 < len({component for *_, component in expected}) < 300


@pytest.mark.parametrize("too_large_to_broadcast", [False, True])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, request, monkeypatch, too_large_to_broadcast
):
    if too_large_to_broadcast:
        request.getfixturevalue("as_on_a_cluster")
        monkeypatch.setattr("earnspan.llm.similarity._BROADCAST_KEYS", 0)
    words = VOCABULARY[:14]
    # 10, 8 and 6 shingles: the first two texts are exactly 80% similar; the third matches neither.
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[:10]),
        *["a hot text"] * 500,
    ]
    docs = documents(spark, make_document_rows(texts) + make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in rows_of(deduplicated)] == [
        None,
        None,
        0,
        2,
        3,
        *range(9000, 9005),
        9004,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(documents(spark, [])).count() == 0


def test_size_bands_match_between_python_and_spark(spark):
    sizes, threshold = range(1, 400), Fraction(4, 5)
    texts = pa.array([" ".join(VOCABULARY[:size]) for size in sizes])
    partitions = partition_sets(build_shingle_sets(texts, 1), threshold)
    size = F.col("id")
    bands_df = spark.range(1, 400).select(
        size - 1, F.inline(get_size_bands(size, threshold))
    )
    assert rows_of(bands_df) == list(
        zip(partitions.sets, partitions.bands, partitions.needed)
    )


def test_components_are_merged_across_partitions(spark):
    edges = make_df(spark, "a long, b long", [(n, n + 1) for n in range(8) if n != 4])
    expected = [(1, 0), (2, 0), (3, 0), (4, 0), (6, 5), (7, 5), (8, 5)]
    assert rows_of(label_components(edges, edges_per_task=3)) == expected
