"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba do fi gu ka lé mo nu pe ri so tü".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "size score kept doc row key rank draw shard slot length words label node digest _doc _block"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in each column, empty and very long text, and duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 4, generate_text(rng, 30), "en", "web")
    return [
        (first_id, None, "en", "web"),
        (first_id + 1, "", None, None),
        (first_id + 2, " \t\n\r\x0b\x0c", "en", None),
        (first_id + 3, generate_text(rng, 60_000) + " " + "x" * 5_000, None, "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(rng, 25), "en", "web"),
        (None, generate_text(rng, 40), "en", "web"),
        (None, None, None, None),
    ]


def make_document_rows(texts: Iterable[str]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))).coalesce(
        2
    )
