"""Score document toxicity from the clauses matched by a weighted finite-state grammar.

The grammar is fixed, but its abusive terms are learned from labelled documents, so it transfers to
any language or slang that has labels. A term is either a word or a stem such as ``trottel*``, which
matches all its inflections and compounds, including those absent from the labelled data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from earnspan.llm.batches import apply_text_udf
from earnspan.llm.frames import sample_labelled_documents, stored_briefly
from earnspan.llm.grammar import (
    KNOWN_SLURS,
    SLUR,
    STOP,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    build_transition_table,
)
from earnspan.llm.words import split_words

SUFFIX_WILDCARD = "*"

# Accumulated clause weight at which a document scores 0.5.
_TOXIC_WEIGHT = 0.75
# Half-life of clause weights in tokens, so isolated words do not accumulate over a long document.
_HALF_LIFE = 500
# Fraction of the documents containing an abusive term that are labelled toxic.
_SLUR_PURITY = 0.98
# Prior for the number of abusive terms in a corpus.
_EXPECTED_SLURS = 40
_MIN_WEIGHT = 0.01
# Weight cap for terms with benign uses: flagging a text takes two, or one aimed at a person.
_AMBIGUOUS_WEIGHT = 0.5
# A word seen in fewer toxic texts than this may have benign uses that the labelled data misses.
_FULL_CONFIDENCE_SUPPORT = 10
_STEM_LENGTHS = range(4, 9)
# Minimum number of distinct words per stem; with fewer, it is just a truncated word.
_STEM_FORMS = 3
_CLAUSE_TOKENS = 12

_TOKEN_PATTERN = re.compile(r"""\w+|[.!?;\n,:()"“”„«»]""")


def learn_slurs(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
) -> dict[str, float]:
    """Return the known abusive terms and those learned from ``labels``, with weights from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Words are counted in at most ``max_examples``
    labelled documents, after removing exact duplicates and most near-duplicates. A word's weight
    is the posterior probability that it indicates toxic text rather than occurring at random.
    Counts are also aggregated by prefix and scored the same way, which finds stems whose
    individual forms are too rare to be significant. Weights are capped at 0.5 for stems, for rare
    words, and for words that occur in clean texts or whose stem does.

    The ``max_terms`` most likely terms are kept, with ties broken lexicographically. Null labels
    are ignored, and nothing is learned unless both classes are present.
    """
    features = apply_text_udf(
        _extract_sketches_and_tokens, "sketch long, terms array<string>"
    ).alias("evidence")
    term_counts = (
        sample_labelled_documents(docs, labels, "toxic", max_examples)
        .select("doc_id", (F.col("label") > 0).alias("toxic"), features)
        .groupBy("toxic", "evidence.sketch")
        .agg(F.min_by("evidence.terms", "doc_id").alias("terms"))
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
    )
    with stored_briefly(term_counts, "terms") as counts:
        n_terms, n_toxic, n_clean = counts.agg(
            F.count("*"), F.sum("in_toxic"), F.sum("in_clean")
        ).first()
        if not n_toxic or not n_clean or n_toxic / (n_toxic + n_clean) >= _SLUR_PURITY:
            return dict(KNOWN_SLURS)
        base_rate = n_toxic / (n_toxic + n_clean)
        log_odds = (
            F.col("in_toxic") * math.log(_SLUR_PURITY / base_rate)
            + F.col("in_clean") * math.log((1 - _SLUR_PURITY) / (1 - base_rate))
            + math.log(min(_EXPECTED_SLURS / n_terms, 1e-3))
        )
        purity = F.col("in_toxic") / (F.col("in_toxic") + F.col("in_clean"))
        is_ambiguous = (purity < _SLUR_PURITY) | (
            F.col("in_toxic") < _FULL_CONFIDENCE_SUPPORT
        )
        top_terms = (
            counts.unionByName(_aggregate_stem_counts(counts))
            .filter("in_toxic > 1")
            .select(
                "term",
                log_odds.alias("log_odds"),
                (1 / (1 + F.exp(-log_odds))).alias("weight"),
                is_ambiguous.alias("ambiguous"),
            )
            .filter(
                (F.col("weight") >= _MIN_WEIGHT) & ~F.col("term").isin(*WORD_CLASSES)
            )
            .orderBy(F.desc("log_odds"), "term")
            .take(max_terms)
        )
    learned = _compute_term_weights(top_terms)
    return KNOWN_SLURS | {
        term: max(weight, KNOWN_SLURS.get(term, 0)) for term, weight in learned
    }


def _aggregate_stem_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts by stem, excluding each stem's largest per-word toxic count."""
    word = F.col("term")
    wildcard = F.lit(SUFFIX_WILDCARD)
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), wildcard))
        for length in _STEM_LENGTHS
    ]
    return (
        counts.withColumn("term", F.explode(F.array_compact(F.array(*stems))))
        .groupBy("term")
        .agg(
            (F.sum("in_toxic") - F.max("in_toxic")).alias("in_toxic"),
            F.sum("in_clean").alias("in_clean"),
            F.count_if(F.col("in_toxic") > 0).alias("forms"),
        )
        .filter(F.col("forms") >= _STEM_FORMS)
        .drop("forms")
    )


def _compute_term_weights(candidates: list[Row]) -> Iterator[tuple[str, float]]:
    """Yield terms with their final weights, keeping only the most likely of overlapping stems."""

    def get_stems(term: str) -> set[str]:
        return {
            term.removesuffix(SUFFIX_WILDCARD)[:length] + SUFFIX_WILDCARD
            for length in _STEM_LENGTHS
        }

    selected = set()
    superseded = set()
    ambiguous_stems = set()
    stems = [
        row
        for row in candidates
        if row.term.endswith(SUFFIX_WILDCARD) and row.log_odds > 0
    ]
    for stem in sorted(stems, key=lambda row: (-row.log_odds, -len(row.term))):
        if stem.term not in superseded and selected.isdisjoint(get_stems(stem.term)):
            selected.add(stem.term)
            superseded |= get_stems(stem.term)
            if stem.ambiguous:
                ambiguous_stems.add(stem.term)
            yield stem.term, min(stem.weight, _AMBIGUOUS_WEIGHT)
    for word in candidates:
        if not word.term.endswith(SUFFIX_WILDCARD):
            is_ambiguous = word.ambiguous or not ambiguous_stems.isdisjoint(
                get_stems(word.term)
            )
            yield word.term, (
                min(word.weight, _AMBIGUOUS_WEIGHT) if is_ambiguous else word.weight
            )


def _extract_sketches_and_tokens(texts: pa.Array) -> tuple[list[int], list[list[str]]]:
    """Return the MinHash sketch and the distinct tokens of each text."""
    sketches = split_words(texts, fold_case=True).sketches()
    return sketches, [
        list(set(_TOKEN_PATTERN.findall(text.lower()))) for text in texts.to_pylist()
    ]


def score_toxicity(
    docs: DataFrame, slurs: Mapping[str, float] = KNOWN_SLURS
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_clauses`` and ``worst_clause`` for every row.

    Only the text is scored, without truncation. Clause weights accumulate and decay with distance,
    and the score is based on their peak, so long texts do not dilute abuse. A text with no matching
    clause, including a null or empty one, scores 0 and has a null ``worst_clause``. Ties for the
    worst clause go to the first. Duplicate rows get identical results.
    """
    return docs.select("doc_id", _build_toxicity_column(slurs).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, slurs: Mapping[str, float] = KNOWN_SLURS, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity score is below ``threshold``."""
    return docs.filter(_build_toxicity_column(slurs)["score"] < threshold)


def _build_toxicity_column(slurs: Mapping[str, float]) -> Column:
    transitions = build_transition_table()
    terms = dict(slurs)
    stems = {
        term[:-1]: weight
        for term, weight in terms.items()
        if term.endswith(SUFFIX_WILDCARD)
    }
    stem_lengths = sorted(set(map(len, stems)))
    violent_words = {
        word for word, word_class in WORD_CLASSES.items() if word_class == VIOLENCE
    }

    def get_slur_weights(words: set[str]) -> dict[str, float]:
        """Map each abusive word to its weight, falling back to that of its longest stem."""
        stem_matches = {
            word: stems[word[:n]]
            for n in stem_lengths
            for word in words
            if word[:n] in stems
        }
        return stem_matches | {word: terms[word] for word in words & terms.keys()}

    def match_clauses(tokens: list[str]) -> Iterator[tuple[int, int, float]]:
        """Yield the sentence start, clause end and weight of each matched clause."""
        words = set(tokens)
        weights = get_slur_weights(words)
        if not weights and violent_words.isdisjoint(words):
            return
        state = sentence_start = 0
        for pos, token in enumerate(tokens):
            symbol = SLUR if token in weights else WORD_CLASSES.get(token, WORD)
            state, weight = transitions[state][symbol]
            if weight:
                yield sentence_start, pos, weight * weights.get(token, 1.0)
            elif symbol == STOP:
                sentence_start = pos + 1

    def score_text(text: str) -> tuple[float, int, str | None]:
        tokens = _TOKEN_PATTERN.findall(text.lower())
        clauses = list(match_clauses(tokens))
        if not clauses:
            return 0.0, 0, None
        peak = decayed_sum = prev_pos = 0
        for _, pos, weight in clauses:
            decayed_sum = decayed_sum * 0.5 ** ((pos - prev_pos) / _HALF_LIFE) + weight
            peak, prev_pos = max(peak, decayed_sum), pos
        sentence_start, end, _ = max(clauses, key=lambda clause: clause[2])
        worst_clause = " ".join(
            tokens[max(sentence_start, end + 1 - _CLAUSE_TOKENS) : end + 1]
        )
        return peak / (peak + _TOXIC_WEIGHT), len(clauses), worst_clause

    return apply_text_udf(
        lambda texts: list(zip(*map(score_text, texts.to_pylist()))),
        "score double, n_clauses long, worst_clause string",
    )
