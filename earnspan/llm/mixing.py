"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source is first repeated in full as many times as fit in its target. The remainder is a sample
with a fixed word count: documents are ranked by random odds divided by inclusion odds, with a
cutoff where the cumulative word count is closest to the remainder. The plan stores one cutoff per
source, so applying it is a simple filter and no text is sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.llm.frames import null_safe_key, stored
from earnspan.operators.joins import lookup_join
from earnspan.operators.ordered import with_running_totals

_WORD_PATTERN = r"\S+"
_RANDOM_BITS = 52
_MAX_PROBABILITY = 1 - 1e-9


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` per row.

    Sizes are word counts. ``weights`` are assigned to sources in name order, nulls last, cycling
    if necessary. The total allocation is ``budget`` times the corpus size. Each source is capped at
    ``max_copies`` times its own size, and the excess is redistributed by weight. A source's sampled
    word count differs from its target by at most half the size of one draw. Within a source, the
    probability of an extra copy grows with the logarithm of the document's size.

    Null or blank text has size 0 and is never sampled. A null source is treated as its own source.
    Draws depend only on seed, id and text, so results are deterministic and duplicate rows have
    the same rank and are sampled together.
    """
    doc_sizes = stored(docs.select("doc_id", *_sampling_columns(seed)), "sizes")
    docs_with_plan = lookup_join(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, budget, max_copies),
        ["source"],
    )
    sampled_words = (F.col("size") * _num_copies()).alias("taken")
    copies = _num_copies().alias("copies")
    return docs_with_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, copies
    )


def build_mixed_corpus(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that `mix_sources` assigns to it."""
    wrapped_docs = docs.select(F.struct("*").alias("row"), *_sampling_columns(seed))
    doc_sizes = stored(wrapped_docs.drop("row"), "sizes")
    plan = _build_sampling_plan(doc_sizes, weights, budget, max_copies)
    docs_with_plan = lookup_join(wrapped_docs, plan, ["source"], keyed_like=doc_sizes)
    return docs_with_plan.select(F.inline(F.array_repeat("row", _num_copies())))


def _sampling_columns(seed: int) -> list[Column]:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    return [
        null_safe_key("source").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        ((hash_bits + 0.5) / 2**_RANDOM_BITS).alias("draw"),
    ]


def _sampling_weight() -> Column:
    """Return the relative inclusion weight, as an integer so that sums are order-independent."""
    return F.ceil(16 * F.log1p("size"))


def _rank() -> Column:
    """Return the Pareto rank (random odds / inclusion odds), or null for ineligible documents."""
    draw = F.col("draw")
    inclusion_prob = F.least(
        F.col("rate") * _sampling_weight(), F.lit(_MAX_PROBABILITY)
    )
    return F.when(
        inclusion_prob > 0,
        (draw / (1 - draw)) / (inclusion_prob / (1 - inclusion_prob)),
    )


def _num_copies() -> Column:
    is_sampled = F.coalesce(_rank() <= F.col("last_rank"), F.lit(False))
    return F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Sequence[float], budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, number of full copies and cutoff rank."""
    if not weights or min(weights) <= 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "weights and max_copies must be positive, and the budget not negative"
        )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * _sampling_weight()).alias("mass"),
    )
    whole_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    quotas = stored(
        _with_targets(sources, weights, budget, max_copies)
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "remainder", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
        .withColumn("rate", F.coalesce(F.try_divide("remainder", "mass"), F.lit(0.0))),
        "quotas",
    )
    sizes_by_rank = (
        lookup_join(doc_sizes, quotas, ["source"])
        .groupBy("source", "remainder", _rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
        .filter(F.col("rank").isNotNull())
    )
    cutoffs = (
        with_running_totals(
            sizes_by_rank, ["source"], ["rank"], {"words": F.col("size")}
        )
        .filter(F.col("running_words") - F.col("size") / 2 <= F.col("remainder"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return stored(quotas.join(cutoffs, "source", "left"), "mix-plan")


def _with_targets(
    sources: DataFrame, weights: Sequence[float], budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, subject to each source's cap (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assuming all earlier ones
    are capped gives a candidate level in words per unit of weight; the actual level is the maximum.
    The unpartitioned windows process only one row per source.
    """
    name_window = Window.orderBy(F.col("source.value").asc_nulls_last())
    weight = F.lit([float(w) for w in weights])[
        (F.row_number().over(name_window) - 1) % len(weights)
    ]
    cap = F.col("source_size") * max_copies
    saturation_order = Window.orderBy(cap / F.col("weight"), "source")
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = (
        budget * F.sum("source_size").over(full_window)
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", remaining_words / remaining_weight)
        .withColumn(
            "target", F.least(cap, F.max("level").over(full_window) * F.col("weight"))
        )
        .drop("weight", "level")
    )
