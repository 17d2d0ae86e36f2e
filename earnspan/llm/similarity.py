"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join partitions the shingle universe (Deng, Li, Wen and Feng, 2015). Each segment has two probe
steps: an exact probe finds sets with an identical segment, and a one-deletion probe finds sets
whose segment differs by one shingle. Each step that misses a set proves one more difference, so
the number of steps required is the maximum allowed differences plus one. The cheapest are used.

1. Prune sets with enough unique segments, whose probes are free and match nothing. This removes
   most of a corpus. Only the rest have their neighbourhoods indexed, one text per distinct set.
2. Compute posting list lengths and select the lists that each set probes.
3. Verify each list against one pivot, which connects a near-duplicate group in linear time.
4. Fully verify lists that still span several components, in tiles of bounded size. Each tile
   returns a spanning forest, which avoids materializing all pairs of a group as rows.
"""

from __future__ import annotations

from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    apply_text_udf,
)
from earnspan.llm.components import contract_edges, label_components
from earnspan.llm.frames import document_key, stored, stored_briefly
from earnspan.llm.shingles import get_size_bands, partition_sets, build_shingle_sets
from earnspan.operators.joins import lookup_join

_DIGEST_COLUMNS = ("digest", "digest_tail")
_POSTING_LIST_KEY = ("signature", "deleted")
_MATRIX_CELLS = 2**21
# Minimum weight of a set, in shingles, because a tile also stores a count for every pair of sets.
_MIN_SET_LOAD = 768
# Keep batches small because the index is several times larger than the source text.
_INDEX_BATCH_BYTES = 2**20
_BROADCAST_KEYS = 2**19


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 2**18,
    edges_per_task: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for every row.

    Rows are connected if their shingle sets have a Jaccard similarity of at least ``threshold``,
    tested with integer arithmetic. ``component_id`` is the minimum id in the connected component.
    Shingles are compared by 64-bit hash. A text shorter than ``shingle_words`` is one shingle. Null
    texts and texts without words have no shingles and match nothing. Texts are never truncated.
    Each row is a separate document, so repeated rows are exact duplicates. A component's id is
    null only if all its document ids are null.

    ``block_shingles`` (shingles per block, or half a tile) and ``edges_per_task`` (edges contracted
    per task) limit memory usage and do not affect the result.
    """
    min_jaccard = Fraction(str(threshold)).limit_denominator(10**6)
    if not 0 < min_jaccard <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    docs = docs.select("doc_id", "text")
    profiles = stored(_compute_set_profiles(docs, shingle_words), "profiles")
    candidates = stored(
        _find_candidate_sets(docs, profiles, shingle_words, min_jaccard), "suspects"
    )
    with ExitStack() as stack:

        def materialize(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(stored_briefly(df, label))

        indexed_sets = _index_candidate_sets(
            docs, candidates, shingle_words, min_jaccard
        )
        sets = stack.enter_context(
            stored_briefly(indexed_sets, "sets", _INDEX_BATCH_BYTES)
        )
        postings = _postings(sets)
        shared_signatures = materialize(_find_shared_signatures(postings), "lists")
        shared_postings = materialize(
            lookup_join(postings, shared_signatures, ["signature"], "inner"), "postings"
        )
        members = materialize(
            _get_posting_list_members(
                shared_postings, materialize(_select_probes(shared_postings), "probes")
            ),
            "members",
        )

        sets = sets.select("node", "size", "shingles")
        pairs = materialize(
            members.select("node", "pivot").filter("node != pivot").distinct(), "pairs"
        )
        labels = label_components(
            _verify_pairs(pairs, sets, min_jaccard), edges_per_task
        )
        labelled_members = materialize(_with_components(members, labels), "labelled")
        unresolved_members = materialize(
            _find_unresolved_groups(labelled_members, sets), "unsettled"
        )
        tile_edges = _find_edges_by_tile(
            unresolved_members, sets, min_jaccard, block_shingles
        )
        labels = label_components(
            labels.toDF("a", "b").union(tile_edges), edges_per_task
        )
    return _assign_component_ids(profiles, candidates, labels)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_similarity_groups`.

    If several rows share that id, or all ids in a group are null, one row per distinct text is
    kept. Texts without words match nothing, so they are kept.
    """
    duplicate_keys = stored(
        find_similarity_groups(docs, shingle_words, threshold)
        .groupBy(F.struct("doc_id", "text_hash").alias("doc"))
        .agg(
            F.count("*").alias("rows"),
            F.expr("bool_or(doc_id <=> component_id) AS leads"),
        )
        .filter("rows > 1 OR NOT leads"),
        "duplicates",
    )
    flagged_docs = docs.select(document_key(), F.struct("*").alias("row")).join(
        _broadcast_if_small(duplicate_keys), "doc", "left"
    )
    deduplicated_docs = (
        flagged_docs.filter("leads")
        .groupBy("doc")
        .agg(F.min_by("row", F.to_json("row")))
    )
    return (
        flagged_docs.filter("leads IS NULL")
        .select("row")
        .union(deduplicated_docs.drop("doc"))
        .select("row.*")
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast materialized join keys if there are few enough, to avoid shuffling the texts."""
    return F.broadcast(keys) if keys.count() <= _BROADCAST_KEYS else keys


def _compute_set_profiles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size and digest of each row's shingle set."""

    def compute_profiles(texts: pa.Array) -> tuple:
        sets = build_shingle_sets(texts, shingle_words)
        return sets.sizes(), *sets.digests()

    profile = apply_text_udf(
        compute_profiles, "n_shingles long, digest long, digest_tail long"
    )
    return docs.select(document_key(), profile.alias("set")).select("doc.*", "set.*")


def _find_candidate_sets(
    docs: DataFrame, profiles: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the minimum id, a representative row and a ``node`` id per distinct candidate set.

    Sets with fewer unique segments get lower node ids. A posting list's pivot is its lowest node,
    so the pivot tends to be the original that the others were copied from.
    """

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        sets = build_shingle_sets(texts, shingle_words)
        partitions = partition_sets(sets, min_jaccard)
        partition_ids = np.repeat(
            sets.digests()[0][partitions.sets] ^ partitions.bands, partitions.n_segments
        )
        keys = partitions.signatures.view(np.int64)
        entries = pa.StructArray.from_arrays([keys, partition_ids], ["key", "cut"])
        segment_counts = np.bincount(
            partitions.sets, partitions.n_segments, len(texts)
        ).astype(np.int64)
        return [to_list_array(entries, lengths_to_offsets(segment_counts))]

    segments = apply_text_udf(
        compute_signatures, "all array<struct<key: long, cut: long>>"
    )["all"]
    unique_segment_counts = (
        docs.select(F.inline(segments))
        .groupBy("key")
        .agg(F.min("cut").alias("cut"), F.max("cut").alias("last_cut"))
        .filter("cut = last_cut")
        .groupBy("cut")
        .agg(F.count("*").alias("private"))
    )
    return (
        profiles.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS, "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("doc"),
        )
        .select("*", F.inline(get_size_bands(F.col("n_shingles"), min_jaccard)))
        .withColumn("cut", F.col("digest").bitwiseXOR(F.col("band")))
        .join(unique_segment_counts, "cut", "left")
        .fillna({"private": 0})
        .filter("private < needed")
        .groupBy(*_DIGEST_COLUMNS, "doc_id", "doc")
        .agg(F.min("private").alias("private"))
        .orderBy("private", *_DIGEST_COLUMNS)
        .select(
            *_DIGEST_COLUMNS,
            "doc_id",
            "doc",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def _index_candidate_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each candidate's shingles, signatures and number of skippable probe steps.

    Sets only probe in their own band, where ``segment`` is the segment index. Elsewhere it is -1.
    """

    def build_index(texts: pa.Array) -> tuple:
        sets = build_shingle_sets(texts, shingle_words)
        partitions = partition_sets(sets, min_jaccard)
        in_home_band = np.repeat(partitions.is_home, partitions.n_segments)
        segment_ids = np.where(
            in_home_band, concat_ranges(0, partitions.n_segments), -1
        )
        set_indices = np.repeat(partitions.sets, partitions.n_segments)

        def build_postings(
            signatures: np.ndarray, repeats: np.ndarray | int
        ) -> pa.Array:
            columns = [
                signatures.view(np.int64),
                np.repeat(segment_ids, repeats).astype(np.int32),
            ]
            offsets = np.searchsorted(
                np.repeat(set_indices, repeats), np.arange(len(texts) + 1)
            )
            postings = pa.StructArray.from_arrays(columns, ["signature", "segment"])
            return to_list_array(postings, offsets)

        skippable_steps = (
            2 * partitions.n_segments - partitions.needed
        ) * partitions.is_home
        return (
            sets.sizes(),
            np.bincount(partitions.sets, skippable_steps, len(texts)).astype(np.int64),
            to_list_array(sets.hashes.view(np.int64), sets.offsets),
            build_postings(partitions.signatures, 1),
            build_postings(partitions.deletion_signatures(), partitions.segment_sizes),
        )

    postings_type = "array<struct<signature: long, segment: int>>"
    schema = f"size long, spare long, shingles array<long>, whole {postings_type}, less_one {postings_type}"
    return (
        docs.select(document_key(), "text")
        .join(_broadcast_if_small(candidates.select("doc", "node")), "doc")
        .dropDuplicates(["node"])
        .select("node", apply_text_udf(build_index, schema).alias("set"))
        .select("node", "set.*")
    )


def _postings(sets: DataFrame) -> DataFrame:
    exact_postings, deletion_postings = (
        sets.select(
            "node", "spare", F.inline(name), F.lit(name == "less_one").alias("deleted")
        )
        for name in ("whole", "less_one")
    )
    return exact_postings.union(deletion_postings)


def _find_shared_signatures(postings: DataFrame) -> DataFrame:
    """Return the length and pivot of the exact and deletion lists for each matchable signature."""
    deleted, node = F.col("deleted"), F.col("node")
    exact_node = F.when(~deleted, node)
    deletion_node = F.when(deleted, node)
    return (
        postings.groupBy("signature")
        .agg(
            F.count(exact_node).alias("n_whole"),
            F.count(deletion_node).alias("n_deleted"),
            F.min(exact_node).alias("whole_pivot"),
            F.min(deletion_node).alias("deleted_pivot"),
        )
        .filter("n_whole > 0 AND n_whole + n_deleted > 1")
    )


def _select_probes(shared_postings: DataFrame) -> DataFrame:
    """Select the posting lists that each set probes, skipping its most expensive steps.

    A step's cost is the number of postings it would read. A segment's second step requires the
    first, so it is ranked by the higher of the two costs. Steps without a shared signature are
    free and have no row.
    """
    deleted = F.col("deleted")
    segment_window = Window.partitionBy("node", "segment")
    exact_cost = F.when(deleted, 0).otherwise(F.col("n_whole") - 1)
    deletion_cost = F.when(deleted, F.col("n_whole")).otherwise(F.col("n_deleted"))

    def build_probe(
        step: int, cost: Column, targets_deletions: Column, n_entries: Column
    ) -> Column:
        fields = {
            "step": F.lit(step),
            "cost": cost,
            "of_deleted": targets_deletions,
            "entries": n_entries,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    steps = F.array(
        build_probe(1, F.col("first_cost"), F.lit(False), exact_cost),
        build_probe(
            2, F.greatest("first_cost", "second_cost"), ~deleted, deletion_cost
        ),
    )
    cost_desc_window = Window.partitionBy("node").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    return (
        shared_postings.filter("segment >= 0")
        .repartition("node")
        .withColumn("first_cost", F.sum(exact_cost).over(segment_window))
        .withColumn("second_cost", F.sum(deletion_cost).over(segment_window))
        .select("node", "spare", "segment", "signature", F.inline(steps))
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .filter("rank > spare AND entries > 0")
        .select("node", "signature", F.col("of_deleted").alias("deleted"))
    )


def _get_posting_list_members(
    shared_postings: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return the indexed sets, probing sets and pivot of each probed posting list."""
    pivot = F.when(F.col("deleted"), F.col("deleted_pivot")).otherwise(
        F.col("whole_pivot")
    )
    indexed_members = lookup_join(
        shared_postings,
        probes.select(*_POSTING_LIST_KEY).distinct(),
        _POSTING_LIST_KEY,
        "left_semi",
    )
    probing_members = probes.join(
        shared_postings.drop("deleted"), ["node", "signature"]
    )
    return indexed_members.unionByName(probing_members).select(
        *_POSTING_LIST_KEY, "node", pivot.alias("pivot")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return an edge for each node-pivot pair that meets the Jaccard threshold."""
    pivots = sets.toDF("pivot", "pivot_size", "pivot_shingles")
    joined_df = lookup_join(
        pairs.join(sets, "node"), pivots, ["pivot"], keyed_like=pairs
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.col("size") + F.col("pivot_size"), min_jaccard
    )
    return joined_df.filter(is_similar).select(
        F.col("node").alias("a"), F.col("pivot").alias("b")
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_jaccard: Fraction
):
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= size_sum * min_jaccard.numerator
    )


def _with_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the pivot's component as ``group`` and flag members of other components ``outside``."""
    labelled_members = members.join(labels, "node", "left")
    joined_df = lookup_join(
        labelled_members, labels.toDF("pivot", "group"), ["pivot"], keyed_like=members
    )
    group = F.coalesce("group", "pivot")
    is_outside = F.coalesce("component", "node") != group
    return joined_df.select(
        *_POSTING_LIST_KEY, "node", group.alias("group"), is_outside.alias("outside")
    )


def _find_unresolved_groups(labelled_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return members of posting lists that span several components, keyed by pivot component."""
    unresolved_lists = (
        labelled_members.filter("outside").select(*_POSTING_LIST_KEY).distinct()
    )
    members = lookup_join(
        labelled_members, unresolved_lists, _POSTING_LIST_KEY, "left_semi"
    ).select("group", "node", "outside")
    return members.distinct().join(sets.select("node", "size"), "node")


def _find_edges_by_tile(
    members: DataFrame, sets: DataFrame, min_jaccard: Fraction, block_shingles: int
) -> DataFrame:
    """Compare each group's ``outside`` members with all its members, in tiles of two blocks.

    Blocks of ``outside`` members have negative ids. Pairs of blocks within the pivot's component
    are already connected and are skipped.
    """
    load = F.greatest("size", F.lit(_MIN_SET_LOAD)) / block_shingles
    is_outside = F.col("outside")
    block = F.col("block")
    other_block = F.col("other")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_outside, load))).alias("outer_blocks"),
        F.ceil(F.sum(F.when(~is_outside, load))).alias("inner_blocks"),
    )
    node_hash = F.xxhash64("node")
    assigned_block = F.when(
        is_outside, -1 - F.pmod(node_hash, "outer_blocks")
    ).otherwise(F.pmod(node_hash, "inner_blocks"))
    last_block = F.when(is_outside, F.col("inner_blocks") - 1).otherwise(-1)
    return (
        lookup_join(members.drop("size"), block_counts, ["group"])
        .join(sets.drop("size"), "node")
        .withColumns(
            {
                "block": assigned_block,
                "other": F.explode(F.sequence(-F.col("outer_blocks"), last_block)),
            }
        )
        .filter(block != other_block)
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .select("group", "low", "high", "node", "shingles")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _compute_tile_edges(tile, min_jaccard), "a long, b long"
        )
    )


def _compute_tile_edges(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return a tile's contracted edges, computing all overlaps as an incidence matrix product."""
    nodes = tile["node"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    shingles = pc.list_flatten(tile["shingles"]).to_numpy()
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    rows = np.repeat(np.arange(len(nodes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = lengths_to_offsets(doc_freqs)

    overlaps = np.zeros((len(nodes), len(nodes)), np.int64)
    chunk_width = _MATRIX_CELLS // len(nodes)
    for start in range(0, len(doc_freqs), chunk_width):
        end = min(start + chunk_width, len(doc_freqs))
        entries = slice(offsets[start], offsets[end])
        incidence = np.zeros((len(nodes), end - start), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    size_sums = np.add.outer(sizes, sizes, dtype=np.int64)
    left, right = np.nonzero(
        np.triu(_meets_jaccard_threshold(overlaps, size_sums, min_jaccard), 1)
    )
    return contract_edges(nodes[left], nodes[right])


def _assign_component_ids(
    profiles: DataFrame, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Assign each row the minimum id in its connected component, including exact duplicates."""
    candidate_roots = candidates.join(labels, "node", "left").select(
        *_DIGEST_COLUMNS, "doc_id", F.coalesce("component", "node").alias("root")
    )
    candidate_roots = stored(candidate_roots, "roots")
    min_ids_by_root = candidate_roots.groupBy("root").agg(
        F.min("doc_id").alias("least_id")
    )
    candidate_min_ids = lookup_join(candidate_roots, min_ids_by_root, ["root"]).select(
        *_DIGEST_COLUMNS, F.col("least_id").alias("doc_id")
    )
    min_ids_by_digest = (
        profiles.filter("n_shingles > 0")
        .select(*_DIGEST_COLUMNS, "doc_id")
        .union(candidate_min_ids)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    labelled_profiles = lookup_join(
        profiles, stored(min_ids_by_digest, "names"), _DIGEST_COLUMNS
    )
    component_id = F.coalesce("least_id", "doc_id").alias("component_id")
    return labelled_profiles.select("doc_id", "n_shingles", component_id, "text_hash")
