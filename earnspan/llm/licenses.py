"""Detect license names and notices using n-gram matching and diagonal voting.

Document bigrams are joined to template bigrams by hash. Each match votes for a diagonal: its
position in the document minus its position in the template. An exact copy of a template puts all
its votes on one diagonal, and each inserted or deleted word shifts them to an adjacent one. A
candidate span can therefore start on one diagonal and end on any other within the maximum edit
distance. Each candidate is verified against the template, and the best overlapping span is kept.
Everything runs in the JVM, and only the matches are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnspan.llm.frames import document_key
from earnspan.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate

# After lowercasing A-Z, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY_CASE_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_NGRAM_SIZE = 2
# Consecutive matching words required for a vote. Filters out common bigrams such as "of the".
_RUN_WORDS = 4
# Upper bound on the number of words in any string.
_ALL_WORDS = 2**30


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return verified spans: ``doc_id``, ``label``, ``start_word``, ``end_word``, ``similarity``.

    A span extends from the first to the last four-word run that it shares with the template.
    Word positions are zero-based and the end is exclusive. ``span`` contains the matched words.
    Similarity is ``1 - edit distance / longer length``, measured against the whole template.
    When spans of the same notice or shared ``clause`` overlap, only the best is kept. All other
    overlapping spans are kept. Spans from duplicate rows are returned once.
    """
    spans = _find_verified_spans(_select_keyed_text(docs), templates, min_similarity)
    return spans.select(
        "doc.doc_id", "label", "start_word", "end_word", "similarity", "span"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = FAMILY_NAMES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Aggregate `find_license_spans` per row, reporting ``base_templates`` matches separately.

    Returns ``doc_id``; ``n_words``; the base spans' count ``n_base``, minimum and maximum start
    positions ``first_word`` and ``last_word``, and ``base_labels``; all ``labels``; and the highest
    similarity as ``score``. Labels are distinct, sorted and comma-separated. Rows without spans,
    including those with null or empty text, have null positions, empty labels and score 0. Text is
    never truncated. Duplicate rows and rows with a null id each get the result for their own text.
    """
    templates = list(dict.fromkeys([*base_templates, *templates]))
    is_base = F.col("template") < len(set(base_templates))
    base_start = F.when(is_base, F.col("start_word"))
    keyed_docs = _select_keyed_text(docs)
    span_stats = (
        _find_verified_spans(keyed_docs, templates, min_similarity)
        .groupBy("doc")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct_labels(F.when(is_base, F.col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(F.col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    n_words = (
        F.regexp_count("text", F.lit(_ANY_CASE_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    return (
        keyed_docs.select("doc", "doc.doc_id", n_words)
        .join(span_stats, "doc", "left")
        .drop("doc")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.coalesce("text", F.lit("")).alias("text"))


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(labels)), ",")


def _find_verified_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    template_table = _build_template_table(docs.sparkSession, templates, min_similarity)
    max_edits = _max_edit_distance(
        max(len(template.text) for template in templates), min_similarity
    )
    candidates = _build_candidate_spans(
        _vote_on_diagonals(docs, template_table), max_edits
    )
    lengths = F.length("span"), F.length("wording")
    max_length = F.greatest(*lengths)
    min_length = F.least(*lengths)
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_similarity)
    # The length difference is a lower bound on the edit distance and is much cheaper to compute.
    may_match = 1 - (max_length - min_length) / max_length >= threshold
    return _resolve_overlapping_spans(
        candidates.join(F.broadcast(template_table), "template")
        .withColumn("wording", F.array_join("template_words", " "))
        .withColumn(
            "similarity",
            F.when(may_match, 1 - F.levenshtein("span", "wording") / max_length),
        )
        .filter(F.col("similarity") >= threshold)
        .withColumns(
            {name: F.col(name).cast("long") for name in ("start_word", "end_word")}
        ),
        max_edits
        + max(
            len(re.findall(WORD_PATTERN, template.text.lower()))
            for template in templates
        ),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(lowercase_map))
        for template in templates
    ]
    if min(map(len, template_words), default=0) < _NGRAM_SIZE:
        raise ValueError(
            f"there must be templates, each of at least {_NGRAM_SIZE} words"
        )
    columns = {
        "template": range(len(templates)),
        "label": [template.label for template in templates],
        "exact": [template.exact for template in templates],
        "clause": [
            template.clause or str(index) for index, template in enumerate(templates)
        ],
        "reach": [
            (
                0
                if template.exact
                else _max_edit_distance(len(" ".join(words)), min_similarity)
            )
            for template, words in zip(templates, template_words)
        ],
        "template_words": template_words,
    }
    return spark.createDataFrame(pa.table(columns))


def _max_edit_distance(n_chars: int, min_similarity: float) -> int:
    """Return the maximum edit distance for a match. Each edit shifts the diagonal by at most 1."""
    edits = (
        n_chars * (1 - min_similarity) / min_similarity
        if min_similarity > 0
        else math.inf
    )
    return math.ceil(min(max(edits, 0), _ALL_WORDS))


def _explode_ngrams(df: DataFrame, words_col: str, position_col: str) -> DataFrame:
    """Return one row per word, with the hash of the n-gram starting at that word."""
    # With a non-outer explode, the optimizer would tokenize every text twice to filter empty ones.
    exploded = df.select(
        "*", F.posexplode_outer(words_col).alias(position_col, "_word")
    )
    next_words = [
        F.get(words_col, F.col(position_col) + step) for step in range(1, _NGRAM_SIZE)
    ]
    return exploded.withColumn("gram", F.xxhash64("_word", *next_words)).drop("_word")


def _vote_on_diagonals(docs: DataFrame, template_table: DataFrame) -> DataFrame:
    """Return one row per document, template and diagonal, with the context words for its spans."""
    length = F.col("length")
    offset = F.col("offset")
    position = F.col("position")
    run_length = F.least(length, F.lit(_RUN_WORDS))
    template_ngrams = (
        _explode_ngrams(template_table, "template_words", "offset")
        .withColumn("length", F.size("template_words"))
        .filter(offset + run_length <= length)
        .withColumn("run", F.slice("template_words", offset + 1, run_length))
        .drop("template_words", "label", "exact", "clause")
    )
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    tokenized_docs = docs.select(
        "doc",
        F.regexp_extract_all(lowercase_text, F.lit(_ANY_CASE_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    context_start = F.greatest(position - offset, F.lit(0))
    return (
        _explode_ngrams(tokenized_docs, "words", "position")
        .join(F.broadcast(template_ngrams), "gram")
        .filter(F.slice("words", position + 1, run_length) == F.col("run"))
        .select(
            "doc",
            "template",
            "reach",
            "position",
            (position + run_length).alias("run_end"),
            (position - offset).alias("diagonal"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, length + F.col("reach")).alias(
                "context"
            ),
        )
        .groupBy("doc", "template", "reach", "diagonal", "context_start", "context")
        .agg(F.min("position").alias("start_word"), F.max("run_end").alias("end_word"))
    )


def _build_candidate_spans(diagonals: DataFrame, max_edits: int) -> DataFrame:
    """Build a candidate ``span`` for each diagonal and each nearby diagonal that extends it."""
    diagonal, start, end = span_cols = [
        F.col(name) for name in ("diagonal", "start_word", "end_word")
    ]
    neighbour_window = (
        Window.partitionBy("doc", "template")
        .orderBy(diagonal)
        .rangeBetween(-max_edits, max_edits)
    )

    def extends_span(other: Column) -> Column:
        within_edit_limit = F.abs(other["diagonal"] - diagonal) <= F.col("reach")
        later_in_template = other["end_word"] - other["diagonal"] > end - diagonal
        return within_edit_limit & later_in_template & (other["end_word"] > end)

    candidate_ends = F.array_union(
        F.array(end), F.filter("neighbours", extends_span)["end_word"]
    )
    span = F.slice("context", start - F.col("context_start") + 1, end - start)
    return (
        diagonals.withColumn(
            "neighbours", F.collect_list(F.struct(*span_cols)).over(neighbour_window)
        )
        .withColumn("end_word", F.explode(candidate_ends))
        .select("doc", "template", start, end, F.array_join(span, " ").alias("span"))
    )


def _resolve_overlapping_spans(spans: DataFrame, max_span_words: int) -> DataFrame:
    """Drop fuzzy spans that overlap a better span of the same clause. Ties keep the earlier one."""
    start = F.col("start_word")
    end = F.col("end_word")
    overlap_window = (
        Window.partitionBy("doc", "clause")
        .orderBy(start)
        .rangeBetween(-max_span_words, max_span_words)
    )
    # Rank a longer template above its own prefix, but only if the text contains the extra words.
    match_score = F.col("similarity") ** 2 * F.length("wording")
    rank = F.struct(match_score, -start, -end, "template")

    def is_better_overlap(other: Column) -> Column:
        overlaps = (other["start_word"] < end) & (other["end_word"] > start)
        return overlaps & (other["rank"] > F.col("rank"))

    return (
        spans.withColumn("rank", rank)
        .withColumn(
            "rivals", F.collect_list(F.struct("rank", start, end)).over(overlap_window)
        )
        .filter(F.col("exact") | ~F.exists("rivals", is_better_overlap))
    )
