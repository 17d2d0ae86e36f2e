"""Tests for the Kneser-Ney model (against a reference implementation) and the quality rules."""

import math
import random
from collections import Counter

import pytest

from earnspan.llm.kneser_ney import fit_bigram_model, with_perplexity
from earnspan.llm.quality_rules import apply_quality_rules
from earnspan.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    VOCABULARY,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)

NUM_HASH_BUCKETS = 1_048_573


def bigrams(text):
    return list(zip([None, *text.split()], text.split()))


def compute_discounts(counts):
    n = Counter(counts.values())
    ratio = n[1] / (n[1] + 2 * n[2])
    return [0] + [
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    ]


def reference_log_perplexity(text, counts, leave_one_out):
    continuation_counts = Counter(word for _, word in counts)
    bigram_discounts = compute_discounts(counts)
    unigram_discounts = compute_discounts(continuation_counts)
    uniform_mass = (
        sum(unigram_discounts[min(count, 3)] for count in continuation_counts.values())
        / NUM_HASH_BUCKETS
    )
    neg_log_likelihood = 0
    for context, word in bigrams(text):
        next_counts = Counter(
            {w: count for (v, w), count in counts.items() if v == context}
        )
        n_contexts = continuation_counts[word] - (
            leave_one_out and next_counts[word] == 1
        )
        next_counts[word] -= leave_one_out
        probability = (
            n_contexts - unigram_discounts[min(n_contexts, 3)] + uniform_mass
        ) / len(counts)
        if next_counts.total():
            backoff_mass = sum(
                bigram_discounts[min(count, 3)] for count in next_counts.values()
            )
            discounted_count = (
                next_counts[word] - bigram_discounts[min(next_counts[word], 3)]
            )
            probability = (
                discounted_count + backoff_mass * probability
            ) / next_counts.total()
        neg_log_likelihood -= math.log(probability)
    return neg_log_likelihood / len(text.split())


def test_sharded_perplexity_matches_reference(spark):
    rng = random.Random(3)
    weights = [rank**-1.3 for rank in range(1, 301)]
    texts = [" ".join(rng.choices(VOCABULARY[:300], weights, k=50)) for _ in range(50)]
    train_texts = texts[:40] + texts[:1]
    eval_texts = [*texts[39:], "never seen before"]
    counts = Counter(pair for text in train_texts for pair in bigrams(text))
    model = fit_bigram_model(
        documents(spark, make_document_rows(train_texts)), frequent=20, least_shards=5
    )
    for input_texts, leave_one_out in ((train_texts, True), (eval_texts, False)):
        docs = documents(spark, make_document_rows(input_texts))
        scored_df = with_perplexity(docs, model, leave_one_out=leave_one_out)
        expected = [
            reference_log_perplexity(text, counts, leave_one_out)
            for text in input_texts
        ]
        actual = dict(scored_df.select("doc_id", "log_perplexity").collect())
        assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-3)


@pytest.mark.parametrize("slots", [2, 53])
def test_hash_bucket_collisions_do_not_merge_word_counts(spark, slots):
    rng = random.Random(3)
    weights = [rank**-1.3 for rank in range(1, 301)]
    texts = [" ".join(rng.choices(VOCABULARY[:300], weights, k=50)) for _ in range(50)]
    train_texts = texts[:40] + texts[:1]
    eval_texts = [*texts[39:], "never seen never seen before"]
    counts = Counter(pair for text in train_texts for pair in bigrams(text))
    corpus = documents(spark, make_document_rows(train_texts))
    models = [
        fit_bigram_model(corpus, slots=n, frequent=20, least_shards=5)
        for n in (slots, NUM_HASH_BUCKETS)
    ]
    for input_texts, leave_one_out in ((train_texts, True), (eval_texts, False)):
        docs = documents(spark, make_document_rows(input_texts) * 2)
        actual, baseline = (
            with_perplexity(docs, model, leave_one_out=leave_one_out)
            .sort("doc_id")
            .toPandas()
            for model in models
        )
        expected = [
            reference_log_perplexity(text, counts, leave_one_out)
            for text in input_texts
        ]
        assert actual.log_perplexity[::2].tolist() == pytest.approx(expected, abs=1e-3)
        assert list(actual.log_word_perplexity) == pytest.approx(
            list(baseline.log_word_perplexity)
        )


@pytest.fixture(scope="module")
def verdicts(spark):
    rng = random.Random(4)

    def generate_noise(n_words):
        return " ".join(f"{rng.getrandbits(40):x}" for _ in range(n_words))

    # Deliberately corrupted texts. For language "xx", random noise is the baseline.
    corrupted = [generate_noise(100), "é# b\n\n \nc <d>\né# b\né# b\r\n \n"]
    corrupted.append("a b c d e f g h " * 2 + generate_noise(37))
    rows = make_document_rows(
        [
            *corrupted,
            *[generate_noise(100)] * 40,
            *[generate_text(rng, 150) for _ in range(400)],
        ]
    )
    rows += [
        (1000 + n, generate_noise(100), "xx", "web") for n in range(20)
    ] + make_edge_case_rows()
    return (
        apply_quality_rules(documents(spark, rows))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_rejects_perplexity_outside_per_language_bounds(verdicts):
    noise = verdicts.loc[0]
    boilerplate = verdicts.loc[3]
    assert (
        not (noise.kept or noise.base_failed) and noise.perplexity > noise.upper_bound
    )
    assert not boilerplate.kept and boilerplate.perplexity < boilerplate.lower_bound
    assert verdicts.query("43 <= doc_id < 2000").kept.all()


def test_duplicates_do_not_bias_quality_filter(spark):
    rng = random.Random(5)
    # Deliberately corrupted texts.
    corrupted = [
        " ".join(f"{word}###" for word in generate_text(rng, 150).split()),
        " ".join(rng.choices(VOCABULARY[:6], k=150)),
    ] * 5
    corrupted.append(
        " ".join(word for word in rng.sample(VOCABULARY[:200], 30) for _ in range(7))
    )
    clean = [generate_text(rng, 150) for _ in range(300)] + [
        generate_text(rng, 150)
    ] * 1500
    actual = (
        apply_quality_rules(documents(spark, make_document_rows(corrupted + clean)))
        .toPandas()
        .sort_values("doc_id")
    )
    assert not actual.base_failed.any()
    assert actual.kept.tolist() == [False] * len(corrupted) + [True] * len(clean)


def test_documents_sharing_a_passage_count_separately_towards_bounds(spark):
    rng = random.Random(6)
    passages = [generate_text(rng, 60) for _ in range(20)]
    typical_texts = [f"{passage} {generate_text(rng, 60)}" for passage in passages * 11]
    rare_word_texts = [" ".join(rng.choices(VOCABULARY, k=120)) for _ in range(60)]
    actual = apply_quality_rules(
        documents(spark, make_document_rows(typical_texts + rare_word_texts))
    ).toPandas()
    # Rare-word texts make up less than 25% of the corpus, so they must not widen the bounds.
    assert actual.word_upper_bound.tolist() == pytest.approx(
        [2.5 * actual.word_perplexity.median()] * len(actual), rel=0.02
    )


def test_perplexity_filter_matches_sample_labels(spark, sample_data):
    sample_dir = str(sample_data / "sf0.1")
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = (
        labelled_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99


def test_computes_counts_and_applies_base_rules(verdicts):
    assert verdicts.loc[1].tolist()[:7] == [8, 13, 5, 1, 0, True, False]
    assert verdicts.loc[2, ["n_words", "n_repeat_words", "base_failed"]].tolist() == [
        53,
        16,
        True,
    ]


def test_evaluates_every_edge_case_row(verdicts):
    edge_cases = verdicts[~(verdicts.index < 9000)]
    assert sorted(edge_cases.n_words) == [0, 0, 0, 0, 25, 30, 30, 40, 60_001]
    assert (edge_cases.kept == (edge_cases.n_words > 0)).all() and (
        edge_cases.perplexity.isna() == ~edge_cases.kept
    ).all()
    assert edge_cases.query("n_words == 30").perplexity.nunique() == 1


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
