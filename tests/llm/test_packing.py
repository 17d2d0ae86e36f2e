"""Tests comparing tokenization and packing with the uncached tokenizer and exhaustive search."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earnspan.llm import packing
from earnspan.llm.queries import default_tokenizer_path
from earnspan.llm.tokens import CachingEncoder
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000a7.'sé漢😀",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(default_tokenizer_path(), remembered=50)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    choices = product(*[range(count + 1) for count in histogram.values()])
    sums = [
        sum(length * count for length, count in zip(histogram, counts))
        for counts in choices
    ]
    solution = packing.solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


def test_plan_is_compact_and_exact_for_billions_of_chunks():
    histogram = {length: 10**9 // length for length in range(1, 257)}
    plan = packing.plan_sequences(histogram, 256)
    assert len(plan) < 2000
    assert all(sum(pattern.elements()) <= 256 for pattern, _ in plan)
    assert {
        n: sum(pattern[n] * repeats for pattern, repeats in plan) for n in histogram
    } == histogram


def test_sequences_contain_every_token_exactly_once(spark, tokenizer):
    rng = random.Random(0)
    rows = (
        make_document_rows(generate_text(rng, rng.randint(1, 60)) for _ in range(300))
        + make_edge_case_rows()
    )
    chunks = packing.tokenize_and_chunk(
        documents(spark, rows), default_tokenizer_path(), capacity=128
    )
    packed = packing.pack_chunks(chunks, capacity=128)
    assembled = packing.assemble_sequences(
        packed, capacity=128, pad_id=60_000
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, n, len(ids), *ids[n : n + 128]) for n in range(0, len(ids), 128)
        )
    assert expected == Counter(
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            *sequences[c.sequence_id][c.offset :][: c.length],
        )
        for c in packed.collect()
    )
    n_padding = sum(ids.count(60_000) for ids in sequences.values())
    n_tokens = sum(sum(row.lengths) for row in assembled)
    assert sum(map(len, sequences.values())) == n_tokens + n_padding
    assert sorted(sequences) == list(range(len(sequences)))
    assert n_padding < 0.01 * n_tokens


def test_packs_skewed_chunk_lengths_without_gaps(spark):
    chunks = spark.range(20_000).selectExpr(
        "id", "if(id % 10 = 0, 4, 3) AS length", "7 AS offset"
    )
    packed = packing.pack_chunks(chunks, capacity=10).toPandas()
    sequences = packed.assign(end=packed.offset + packed.length).groupby("sequence_id")
    assert sequences.size().sum() == 20_000
    assert (sequences.length.sum() == sequences.end.max()).all()
    assert Counter(sequences.end.max()) == {10: 2000, 9: 4666, 6: 1}


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    empty_df = packing.tokenize_and_chunk(
        documents(spark, []), default_tokenizer_path()
    )
    assert packing.pack_chunks(empty_df).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(make_df(spark, "length long", [(1025,), (None,), (5,)]))
