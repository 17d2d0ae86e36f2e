"""Filter out documents that are too short, repetitive, or perplexity outliers for their language.

The perplexity rule uses a Kneser-Ney model fitted on the corpus itself. Noisy text scores far
above the typical perplexity for its language, while menus and repetitive text score far below it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.llm.batches import segment_sums, apply_text_udf
from earnspan.llm.frames import null_safe_key, stored
from earnspan.llm.kneser_ney import BigramModel, fit_bigram_model, with_perplexity
from earnspan.llm.words import split_words
from earnspan.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Round log-perplexities to this many decimals to bound the state of the percentile aggregation.
_DECIMALS = 2
# Three standard deviations of per-word surprisal. Widens the bounds for short, noisier texts.
_WORD_NOISE = 10.0
# N-gram length used to detect texts whose own repetition makes them predictable.
_SHORT_REPEAT_WINDOW = 4
_PERPLEXITY_COLUMNS = ("log_perplexity", "log_word_perplexity")


def apply_quality_rules(
    docs: DataFrame,
    model: BigramModel | None = None,
    *,
    fence: float = 3.0,
    upper_ratio: float = 4.0,
    lower_ratio: float = 4.0,
    word_ratio: float = 2.5,
) -> DataFrame:
    """Compute metrics and a ``kept`` flag per row of ``docs`` (``doc_id``, ``text``, ``lang``).

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated 8-grams). ``base_failed`` means fewer than 20 words or over 30% repeated words.

    The remaining documents must fall within two inclusive per-language ranges: ``perplexity``
    between ``lower_bound`` and ``upper_bound``, and ``word_perplexity`` (from the lower-order
    model) between ``word_lower_bound`` and ``word_upper_bound``. Duplicates lower the perplexity of
    good text and are left to deduplication, so ``lower_bound`` only applies when over 30% of a
    text's words are in repeated 4-grams. Duplicates do not affect word perplexity.

    Bounds are computed from all documents that pass the base rules, counting exact duplicates and
    many near-duplicates once. Each bound lies ``fence`` times as far from the median log-perplexity
    as the quartile on that side. The margin is at least a factor of ``upper_ratio``,
    ``lower_ratio`` or ``word_ratio``, and is wider for short texts. If ``model`` is omitted, one
    is fitted on ``docs``.

    Null texts and texts without words get zero counts and no perplexity, and fail the base rules.
    A null ``lang`` is its own group. Texts are never truncated; duplicate rows get equal results.
    """
    schema = ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, "n_echo_words", "signature")
    )
    counts = apply_text_udf(_compute_text_stats, schema).alias("counts")
    counts_df = docs.select(
        "doc_id", "text", null_safe_key("lang").alias("lang"), counts
    )
    scoring_model = model or fit_bigram_model(docs, for_other_texts=False)
    scored_df = with_perplexity(counts_df, scoring_model, leave_one_out=model is None)
    metrics_df = stored(
        scored_df.select("doc_id", "lang", "counts.*", *_PERPLEXITY_COLUMNS), "measures"
    )

    base_failed = (F.col("n_words") < MIN_WORDS) | _is_repetitive("n_repeat_words")
    quartiles_df = stored(
        _compute_language_quartiles(metrics_df.filter(~base_failed)), "bands"
    )
    log_perplexity, log_word_perplexity = map(F.col, _PERPLEXITY_COLUMNS)
    low, high = _outlier_bounds("log_perplexity", fence, lower_ratio, upper_ratio)
    word_low, word_high = _outlier_bounds(
        "log_word_perplexity", fence, word_ratio, word_ratio
    )
    is_repetitive_outlier = (log_perplexity < low) & _is_repetitive("n_echo_words")
    within_bounds = (
        (log_perplexity <= high)
        & ~is_repetitive_outlier
        & log_word_perplexity.between(word_low, word_high)
    )
    return lookup_join(metrics_df, quartiles_df, ["lang"]).select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & within_bounds).alias("kept"),
        F.exp(log_perplexity).alias("perplexity"),
        F.exp(low).alias("lower_bound"),
        F.exp(high).alias("upper_bound"),
        F.exp(log_word_perplexity).alias("word_perplexity"),
        F.exp(word_low).alias("word_lower_bound"),
        F.exp(word_high).alias("word_upper_bound"),
    )


def _is_repetitive(repeat_count_col: str) -> Column:
    return 100 * F.col(repeat_count_col) > MAX_REPEAT_PERCENT * F.col("n_words")


def _compute_language_quartiles(metrics_df: DataFrame) -> DataFrame:
    """Compute per-language quartiles of both log-perplexities, using each signature's maximum."""
    max_perplexities = [
        F.round(F.max(name), _DECIMALS).alias(name) for name in _PERPLEXITY_COLUMNS
    ]
    quartiles = [
        F.percentile(name, [0.25, 0.5, 0.75]).alias(name)
        for name in _PERPLEXITY_COLUMNS
    ]
    return (
        metrics_df.groupBy("lang", "signature")
        .agg(*max_perplexities)
        .groupBy("lang")
        .agg(F.struct(*quartiles).alias("quartiles"))
    )


def _outlier_bounds(
    metric: str, fence: float, lower_ratio: float, upper_ratio: float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of a metric, given each row's language and word count."""
    q1, median, q3 = (F.col("quartiles")[metric][i] for i in range(3))
    noise_margin = F.try_divide(F.lit(_WORD_NOISE), F.sqrt("n_words"))
    lower_margin = F.greatest(
        fence * (median - q1), F.lit(math.log(lower_ratio)), noise_margin
    )
    upper_margin = F.greatest(
        fence * (q3 - median), F.lit(math.log(upper_ratio)), noise_margin
    )
    return median - lower_margin, median + upper_margin


def _compute_text_stats(texts: pa.Array) -> tuple:
    words = split_words(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    # Whitespace is ASCII-only, so every UTF-8 continuation byte belongs to a word.
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return (
        words.counts(),
        segment_sums(words.ends - words.starts, words.offsets) - continuation_bytes,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.repeated(REPEAT_WINDOW),
        words.repeated(_SHORT_REPEAT_WINDOW),
        words.signatures(),
    )
