"""An interpolated bigram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every bigram in the corpus without pruning, so the model grows with the corpus. It is
stored as a table of shards, each a sorted array of bigram hashes with their counts, and is never
collected: bigrams are shuffled to their shards, which return per-document sums. Only two fixed-size
structures are broadcast. One is a word hash table, with each slot assigned to its most frequent
word. The other holds the most frequent bigrams, which are scored locally to avoid hot shards.

A word without a slot is considered rare. It is identified by its 64-bit hash, and all its bigrams
are stored and scored in one shard of a second table. Words therefore never share counts, regardless
of vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earnspan.llm.batches import (
    find_run_starts,
    segment_sums,
    apply_text_udf,
    iter_text_slices,
)
from earnspan.llm.frames import broadcast_with_class, stored, stored_briefly
from earnspan.llm.words import mix64, split_words

_TEXT_BYTES_PER_BATCH = 12 * 2**20
# Row indices within a text slice fit in this many bits.
_ROW_BITS = 16
# Log-probabilities are summed as integer multiples of this unit, so sums are order-independent.
_SURPRISAL_UNIT = 2**-12
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_WORD_COUNTS = ("total", "once", "twice", "more", "preceded")
# The lowest-order distribution is uniform over max(observed vocabulary size + 1, this many) words.
_MIN_VOCABULARY_SIZE = 1_048_573
_LINK_SCHEMA = "shard long, words binary, others binary, leads binary"
_RARE_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(("_doc", "pair", "words", "units", "word_units"), pa.int64())
    | dict.fromkeys(("own", "share", "lower"), pa.float64())
)


class HashLayout(NamedTuple):
    """Hashing scheme that maps words to ``slots`` and bigrams to ``shards``.

    Slot 0 marks the start of a text. ``holders`` stores the hash of the word assigned to each slot.
    """

    slots: int
    shards: int
    holders: np.ndarray

    def span(self) -> int:
        """Return the key range size; shard ``s`` covers ``[s * span, (s + 1) * span)``."""
        return self.slots**2 // self.shards + 1

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bigram's context and word (slots, or hashes if rare) and document index."""
        tokens = split_words(texts)
        words = tokens.hashes.view(np.int64)
        slots = words % (self.slots - 1) + 1
        np.copyto(words, slots, where=self.holders[slots] == words)
        contexts = np.roll(words, 1)
        contexts[tokens.offsets[:-1][tokens.counts() > 0]] = 0
        return contexts, words, tokens.owners()

    def is_rare(self, words: np.ndarray) -> np.ndarray:
        return words.view(np.uint64) >= self.slots

    def keys(self, bigrams: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of bigrams with no rare word, and their document indices."""
        contexts, words, doc_indices = bigrams
        is_common = ~(self.is_rare(contexts) | self.is_rare(words))
        pair_ids = contexts[is_common] * self.slots + words[is_common]
        offsets = pair_ids // self.shards
        keys = (pair_ids - offsets * self.shards) * self.span() + offsets
        composite_keys = np.sort(keys << _ROW_BITS | doc_indices[is_common])
        return composite_keys >> _ROW_BITS, composite_keys & (2**_ROW_BITS - 1)

    def words_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode bigram keys into their context and word slots."""
        shard_ids = keys // self.span()
        pair_ids = (keys - shard_ids * self.span()) * self.shards + shard_ids
        contexts = pair_ids // self.slots
        return contexts, pair_ids - contexts * self.slots

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Partition sorted keys by shard, yielding each shard ID and its slice of the keys."""
        starts = find_run_starts(keys // self.span()).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            yield int(keys[start]) // self.span(), slice(start, end)


class BroadcastModel(NamedTuple):
    """The part of the model broadcast to every task; its size is fixed by the fit parameters."""

    layout: HashLayout
    totals: np.ndarray
    reserved: np.ndarray
    preceded: np.ndarray
    discounts: np.ndarray
    word_discounts: np.ndarray
    n_bigrams: float
    floor: float
    frequent_keys: np.ndarray
    frequent_counts: np.ndarray

    def surprisal(
        self, keys: np.ndarray, counts: np.ndarray, leave_one_out: bool
    ) -> np.ndarray:
        """Return the fixed-point negative log-probability of bigrams with the given counts."""
        contexts, words = self.layout.words_of(keys)
        word_stats = (
            self.totals[contexts],
            self.reserved[contexts],
            self.preceded[words],
        )
        discounted_prob, backoff_weight, lower_prob = self.terms(
            counts, *word_stats, leave_one_out
        )
        return _to_surprisal_units(discounted_prob + backoff_weight * lower_prob)

    def terms(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        backoff_mass: np.ndarray,
        continuation_counts: np.ndarray,
        leave_one_out: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms of the probability ``discounted_prob + backoff_weight * lower_prob``.

        Only the lower-order probability depends on ``continuation_counts``.
        """
        totals = totals.astype(float)
        continuation_counts = continuation_counts.astype(np.int64)
        discount = self.discounts[np.minimum(counts, 3)]
        if leave_one_out:
            totals = totals - 1
            continuation_counts = continuation_counts - (counts == 1)
            counts = counts - 1
            new_discount = self.discounts[np.minimum(counts, 3)]
            backoff_mass = backoff_mass - discount + new_discount
            discount = new_discount
        seen, totals = totals > 0, np.maximum(totals, 1)
        discounted_prob = seen * (counts - discount) / totals
        backoff_weight = np.where(seen, backoff_mass / totals, 1)
        return discounted_prob, backoff_weight, self._continuation(continuation_counts)

    def word_surprisal(
        self, continuation_counts: np.ndarray, leave_one_out: bool
    ) -> np.ndarray:
        """Return the lower-order surprisal, based on each word's number of distinct contexts."""
        return _to_surprisal_units(
            self._continuation(continuation_counts.astype(np.int64) - leave_one_out)
        )

    def _continuation(self, continuation_counts: np.ndarray) -> np.ndarray:
        discounted = (
            continuation_counts
            - self.word_discounts[np.clip(continuation_counts, 0, 3)]
        )
        return (np.maximum(discounted, 0) + self.floor) / self.n_bigrams


class BigramModel(NamedTuple):
    """Materialized bigram ``shards``, a `BroadcastModel` and the ``rare`` word shards."""

    shards: DataFrame
    resident: Broadcast
    rare: DataFrame


class RareWordLinks(NamedTuple):
    """Bigrams indexed by their rare ``words``; ``leads`` is true when that word comes first.

    A bigram of two rare words produces one link for each word.
    """

    words: np.ndarray
    others: np.ndarray
    leads: np.ndarray

    def keys(self) -> np.ndarray:
        return mix64(mix64(self.words + self.leads) + self.others.view(np.uint64))

    def packed(self, indices: np.ndarray) -> dict[str, bytes]:
        """Serialize the links at ``indices``, which must be in ascending word order."""
        words, other_words, is_context = (
            column[indices].astype(np.int64) for column in self
        )
        return {
            "words": _pack_sorted(words),
            "others": _pack(other_words),
            "leads": _pack(is_context),
        }


def fit_bigram_model(
    docs: DataFrame,
    *,
    for_other_texts: bool = True,
    slots: int = 1_048_573,
    frequent: int = 2**20,
    shard_text_bytes: int = 2**25,
    least_shards: int = 32,
) -> BigramModel:
    """Fit the model on all texts. Null and empty texts are ignored; duplicates are counted.

    One shard is created per ``shard_text_bytes`` of text, which bounds task memory. Up to ``slots``
    words (ideally a prime number) and about ``frequent`` bigrams are broadcast. These sizes affect
    only where counts are stored, not their values.

    Singleton bigram keys make up most of the model. They are not needed to score the training
    texts, where any bigram that is not repeated is known to occur once, so they are stored only
    when ``for_other_texts`` is set.
    """
    if not 2 <= slots <= 2**23:
        raise ValueError("there must be from 2 to 2**23 word slots")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(least_shards, math.ceil(text_bytes / shard_text_bytes))
    layout = HashLayout(slots, n_shards, _assign_word_slots(docs, slots))
    broadcast_layout = broadcast_with_class(docs.sparkSession, layout)
    rare_df = stored(
        _build_links(docs.withColumn("_doc", F.lit(0)), lambda: broadcast_layout.value)
        .drop("owners", "docs")
        .groupBy("shard")
        .applyInArrow(
            lambda parts: _merge_links(parts, broadcast_layout.value),
            f"{_LINK_SCHEMA}, counts binary, spectrum array<long>, word_summary array<long>",
        ),
        "rare-words",
    )
    frequent_per_shard = math.ceil(frequent / layout.shards)
    counts_df = (
        docs.select("text")
        .mapInArrow(
            lambda batches: _count_bigrams(batches, broadcast_layout.value),
            "shard long, keys binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda parts: _merge_counts(parts, frequent_per_shard),
            "shard long, singletons binary, keys binary, counts binary, "
            "frequent_keys binary, frequent_counts binary, spectrum array<long>",
        )
    )
    with stored_briefly(counts_df, "bigram-counts") as shards_df:
        broadcast_model = broadcast_with_class(
            docs.sparkSession,
            _collect_broadcast_model(shards_df, rare_df, layout, broadcast_layout),
        )
        bigrams_df = shards_df.select(*_shard_columns(for_other_texts))
        return BigramModel(stored(bigrams_df, "bigrams"), broadcast_model, rare_df)


def _shard_columns(with_singletons: bool) -> list[str]:
    return ["shard", "keys", "counts", *(["singletons"] if with_singletons else [])]


def with_perplexity(
    docs: DataFrame, model: BigramModel, *, leave_one_out: bool
) -> DataFrame:
    """Replace ``text`` with ``log_perplexity``, the mean surprisal per word (null if no words).

    Use ``leave_one_out`` when scoring the training documents. Each word is then scored with its
    own occurrence excluded from the counts; otherwise even gibberish would score well.

    Duplicates still lower each other's perplexity, so ``log_word_perplexity`` gives the same metric
    under the lower-order model, whose counts are unaffected by duplicates. For that metric,
    ``leave_one_out`` excludes one distinct context.
    """
    broadcast_model = model.resident

    def score_frequent(texts: pa.Array) -> list[np.ndarray]:
        local_model = broadcast_model.value
        _, words, word_rows = bigrams = local_model.layout.bigrams(texts)
        is_rare = local_model.layout.is_rare(words)
        keys, key_rows = local_model.layout.keys(bigrams)
        counts = _lookup_counts(
            keys, local_model.frequent_keys, local_model.frequent_counts
        )
        is_frequent = counts > 0
        units = local_model.surprisal(
            keys[is_frequent], counts[is_frequent], leave_one_out
        )
        metrics = [
            (word_rows, None),
            (word_rows[is_rare], None),
            (key_rows[~is_frequent], None),
            (key_rows[is_frequent], units),
        ]
        metrics.append(
            (
                word_rows[~is_rare],
                local_model.word_surprisal(
                    local_model.preceded[words[~is_rare]], leave_one_out
                ),
            )
        )
        return [
            np.bincount(rows, weights, len(texts)).astype(np.int64)
            for rows, weights in metrics
        ]

    def score_requests(shard: pa.Table, requests: pa.Table) -> pa.Table:
        return _score_shard(shard, requests, broadcast_model.value, leave_one_out)

    keyed_df = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    requests_df = keyed_df.select("_doc", "text").mapInArrow(
        lambda batches: _build_shard_requests(batches, broadcast_model.value),
        "shard long, keys binary, owners binary, docs binary",
    )
    remote_scores_df = (
        model.shards.select(*_shard_columns(not leave_one_out))
        .groupBy("shard")
        .cogroup(requests_df.groupBy("shard"))
        .applyInArrow(score_requests, "_doc long, words long, units long")
        .groupBy("_doc")
        .agg((F.sum("units") / F.sum("words")).alias("_remote_mean"))
    )
    rare_scores_df = stored(_score_rare(keyed_df, model, leave_one_out), "rare-scores")
    local_scores = apply_text_udf(
        score_frequent,
        "words long, rare_words long, remote_words long, units long, word_units long",
    )
    remote_units = F.col("_local.remote_words") * F.coalesce("_remote_mean", F.lit(0))
    rare_words = F.col("_local.rare_words")
    units = (
        F.col("_local.units")
        + remote_units
        + rare_words * F.coalesce("_rare_mean", F.lit(0))
    )
    word_units = F.col("_local.word_units") + rare_words * F.coalesce(
        "_rare_word_mean", F.lit(0)
    )
    return (
        keyed_df.withColumn("_local", local_scores)
        .drop("text")
        .join(remote_scores_df, "_doc", "left")
        .join(rare_scores_df, "_doc", "left")
        .withColumn(
            "log_perplexity", F.try_divide(units * _SURPRISAL_UNIT, "_local.words")
        )
        .withColumn(
            "log_word_perplexity",
            F.try_divide(word_units * _SURPRISAL_UNIT, "_local.words"),
        )
        .drop("_doc", "_local", "_remote_mean", "_rare_mean", "_rare_word_mean")
    )


def _assign_word_slots(docs: DataFrame, slots: int) -> np.ndarray:
    """Return the hash of the most frequent word in each slot."""

    def count_word_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                hashes = split_words(batch["text"][rows]).hashes.view(np.int64)
                word_counts = pa.table(
                    list(np.unique(hashes, return_counts=True)), ["word", "count"]
                )
                yield from word_counts.to_batches(2**16)

    # Break ties using the high bits of the hash.
    rank = F.sum("count") * 2**20 + F.shiftrightunsigned("word", 44)
    top_words_df = (
        docs.select("text")
        .mapInArrow(count_word_hashes, "word long, count long")
        .groupBy("word")
        .agg(rank.alias("rank"))
        .groupBy(F.pmod("word", F.lit(slots - 1)))
        .agg(F.max_by("word", "rank").alias("holder"))
    )
    with stored_briefly(top_words_df.select("holder"), "holders") as materialized_df:
        hashes = materialized_df.toArrow()["holder"].to_numpy()
    slot_hashes = np.zeros(slots, np.int64)
    slot_hashes[hashes % (slots - 1) + 1] = hashes
    return slot_hashes


def _build_links(docs: DataFrame, get_layout: Callable[[], HashLayout]) -> DataFrame:
    """Build `RareWordLinks` for each text slice, packed per shard with their document IDs."""

    def build_shard_rows(batch: pa.RecordBatch, layout: HashLayout) -> Iterator[dict]:
        contexts, words, doc_indices = layout.bigrams(batch["text"])
        is_rare_word = layout.is_rare(words)
        is_rare_context = layout.is_rare(contexts)
        links = RareWordLinks(
            np.concatenate([words[is_rare_word], contexts[is_rare_context]]),
            np.concatenate([contexts[is_rare_word], words[is_rare_context]]),
            np.repeat([False, True], [is_rare_word.sum(), is_rare_context.sum()]),
        )
        doc_indices = np.concatenate(
            [doc_indices[is_rare_word], doc_indices[is_rare_context]]
        )
        shard_ids = links.words % layout.shards
        order = np.lexsort((links.words, shard_ids))
        for link_indices in np.split(order, find_run_starts(shard_ids[order]))[1:]:
            unique_docs, local_indices = np.unique(
                doc_indices[link_indices], return_inverse=True
            )
            yield {
                "shard": int(shard_ids[link_indices[0]]),
                **links.packed(link_indices),
                "owners": _pack(local_indices),
                "docs": batch["_doc"].to_numpy()[unique_docs].tobytes(),
            }

    def build_link_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                if shard_rows := list(build_shard_rows(batch[rows], get_layout())):
                    yield pa.RecordBatch.from_pylist(shard_rows)

    schema = f"{_LINK_SCHEMA}, owners binary, docs binary"
    return docs.select("_doc", "text").mapInArrow(build_link_batches, schema)


def _unpack_links(parts: pa.Table | pa.RecordBatch) -> RareWordLinks:
    other_words, is_context = (
        _concat_arrays(map(_unpack, parts[name])) for name in ("others", "leads")
    )
    return RareWordLinks(
        _concat_arrays(map(_unpack_sorted, parts["words"])), other_words, is_context > 0
    )


def _merge_links(parts: pa.Table, layout: HashLayout) -> pa.Table:
    links = _unpack_links(parts)
    _, unique_indices, counts = np.unique(
        links.keys(), return_index=True, return_counts=True
    )
    order = np.lexsort((links.leads[unique_indices], links.words[unique_indices]))
    unique_indices, counts = unique_indices[order], counts[order]
    words, other_words, is_context = (column[unique_indices] for column in links)
    shard = {
        "shard": parts["shard"][0].as_py(),
        **links.packed(unique_indices),
        "counts": _pack(counts),
        "spectrum": _count_of_counts(
            counts[~(is_context & layout.is_rare(other_words))]
        ).tolist(),
        "word_summary": _word_summary(
            np.unique(words[~is_context], return_counts=True)[1]
        ).tolist(),
    }
    return pa.Table.from_pylist([shard])


def _score_rare(docs: DataFrame, model: BigramModel, leave_one_out: bool) -> DataFrame:
    """Compute each ``_doc``'s rare-word bigram and unigram surprisal, averaged per rare word."""
    broadcast_model = model.resident

    def score_requests(shard: pa.Table, requests: pa.Table) -> pa.Table:
        return _score_rare_shard(shard, requests, broadcast_model.value, leave_one_out)

    interpolated_prob = F.max("own") + F.max("share") * F.max("lower")
    units = F.coalesce(
        F.sum("units"),
        F.sum("words") * F.rint(-F.log(interpolated_prob) / _SURPRISAL_UNIT),
    )
    return (
        model.rare.select("shard", *RareWordLinks._fields, "counts")
        .groupBy("shard")
        .cogroup(
            _build_links(docs, lambda: broadcast_model.value.layout).groupBy("shard")
        )
        .applyInArrow(score_requests, from_arrow_schema(_RARE_SCORE_SCHEMA))
        .groupBy("_doc", "pair")
        .agg(
            units.alias("units"),
            *[F.sum(name).alias(name) for name in ("words", "word_units")],
        )
        .groupBy("_doc")
        .agg(
            (F.sum("units") / F.sum("words")).alias("_rare_mean"),
            (F.sum("word_units") / F.sum("words")).alias("_rare_word_mean"),
        )
    )


def _score_rare_shard(
    shard: pa.Table, requests: pa.Table, model: BroadcastModel, leave_one_out: bool
) -> pa.Table:
    """Score the links requested from one shard and sum the results per document.

    A ``pair`` of rare words gets a separate row with the probability terms this shard can compute.
    """
    shard_links = _unpack_links(shard)
    link_counts = _concat_arrays(map(_unpack, shard["counts"]))
    vocabulary, word_indices = np.unique(shard_links.words, return_inverse=True)
    word_counts = np.zeros((len(_WORD_COUNTS), len(vocabulary)), np.int64)
    _accumulate_word_counts(
        word_counts,
        word_indices[shard_links.leads],
        link_counts[shard_links.leads],
        word_indices[~shard_links.leads],
    )
    word_stats = (
        word_counts[0],
        model.discounts[1:] @ word_counts[1:4],
        word_counts[-1],
    )
    link_keys, order = np.unique(shard_links.keys(), return_index=True)
    link_counts = link_counts[order]

    results = [_RARE_SCORE_SCHEMA.empty_table()]
    for row, (doc_indices, doc_ids) in enumerate(
        zip(requests["owners"], requests["docs"])
    ):
        words, other_words, is_context = links = _unpack_links(requests.slice(row, 1))
        doc_indices, doc_ids = _unpack(doc_indices), np.frombuffer(
            doc_ids.as_buffer(), np.int64
        )
        both_rare = model.layout.is_rare(other_words)
        slots = np.where(both_rare, 0, other_words)
        totals, backoff_mass, continuation_counts = (
            _lookup_counts(words, vocabulary, values) for values in word_stats
        )
        discounted_prob, backoff_weight, lower_prob = model.terms(
            _lookup_counts(links.keys(), link_keys, link_counts),
            np.where(is_context, totals, model.totals[slots]),
            np.where(is_context, backoff_mass, model.reserved[slots]),
            np.where(is_context, model.preceded[slots], continuation_counts),
            leave_one_out,
        )
        metrics = {
            "words": ~is_context & ~both_rare,
            "units": _to_surprisal_units(
                np.where(both_rare, 1, discounted_prob + backoff_weight * lower_prob)
            ),
            "word_units": model.word_surprisal(continuation_counts, leave_one_out)
            * ~is_context,
        }
        sums = {
            name: np.bincount(doc_indices, weights).astype(np.int64)
            for name, weights in metrics.items()
        }
        pair_ids = mix64(np.where(is_context, words, other_words)).view(
            np.int64
        ) + np.where(is_context, other_words, words)
        group_keys = {"_doc": doc_ids[doc_indices], "pair": pair_ids}
        results += [
            pa.table({"_doc": doc_ids, **sums}),
            pa.table(
                {**group_keys, "own": discounted_prob, "share": backoff_weight}
            ).filter(both_rare & is_context),
            pa.table(
                {**group_keys, "words": np.ones_like(pair_ids), "lower": lower_prob}
            ).filter(both_rare & ~is_context),
        ]
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], layout: HashLayout
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in each text slice and emit one packed row of partial counts per shard."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            keys, _ = layout.keys(layout.bigrams(batch["text"][rows]))
            starts = find_run_starts(keys)
            keys, counts = keys[starts], np.diff(starts, append=len(keys))
            shard_rows = [
                {
                    "shard": shard_id,
                    "keys": _pack_sorted(keys[key_range]),
                    "counts": _pack(counts[key_range]),
                }
                for shard_id, key_range in layout.by_shard(keys)
            ]
            if shard_rows:
                yield pa.RecordBatch.from_pylist(shard_rows)


def _merge_counts(parts: pa.Table, frequent: int) -> pa.Table:
    keys = np.concatenate([_unpack_sorted(part) for part in parts["keys"]])
    counts = np.concatenate([_unpack(part) for part in parts["counts"]])[
        np.argsort(keys)
    ]
    keys.sort()
    starts = find_run_starts(keys)
    keys, counts = keys[starts], segment_sums(counts, np.append(starts, len(keys)))

    repeated = np.flatnonzero(counts > 1)
    top_indices = np.sort(
        repeated[np.argsort(-counts[repeated], kind="stable")[:frequent]]
    )
    shard = {
        "shard": parts["shard"][0].as_py(),
        "singletons": _pack_sorted(keys[counts == 1]),
        "keys": _pack_sorted(keys[repeated]),
        "counts": _pack(counts[repeated]),
        "frequent_keys": _pack_sorted(keys[top_indices]),
        "frequent_counts": _pack(counts[top_indices]),
        "spectrum": _count_of_counts(counts).tolist(),
    }
    return pa.Table.from_pylist([shard])


def _collect_broadcast_model(
    shards_df: DataFrame,
    rare_df: DataFrame,
    layout: HashLayout,
    broadcast_layout: Broadcast,
) -> BroadcastModel:
    """Collect at most one row per word slot, plus each shard's frequent bigrams, to the driver."""
    word_counts_df = (
        shards_df.select("singletons", "keys", "counts")
        .unionByName(
            rare_df.select(*RareWordLinks._fields, "counts"), allowMissingColumns=True
        )
        .mapInArrow(
            lambda batches: _count_words(batches, broadcast_layout.value),
            ", ".join(f"{name} long" for name in ("slot", *_WORD_COUNTS)),
        )
        .groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in _WORD_COUNTS])
    )
    shard_stats = shards_df.select(
        "shard", "frequent_keys", "frequent_counts", "spectrum"
    ).toArrow()
    shard_stats = shard_stats.sort_by("shard")
    rare_stats = rare_df.select("spectrum", "word_summary").toArrow().to_pydict()
    count_histograms = shard_stats["spectrum"].to_pylist() + rare_stats["spectrum"]
    discounts = estimate_discounts(np.reshape(count_histograms, (-1, 4)).sum(axis=0))
    backoff_mass = sum(
        F.col(name) * discount
        for name, discount in zip(_WORD_COUNTS[1:], discounts[1:].tolist())
    )
    columns = [
        column.cast("float")
        for column in (F.col("total"), backoff_mass, F.col("preceded"))
    ]
    used_slots, *values = (
        word_counts_df.select(F.col("slot").cast("int"), *columns).toArrow().columns
    )
    word_stats = np.zeros((3, layout.slots), np.float32)
    word_stats[:, used_slots.to_numpy()] = [column.to_numpy() for column in values]

    summary = np.sum(
        [_word_summary(word_stats[2].astype(np.int64)), *rare_stats["word_summary"]],
        axis=0,
    )
    n_words, n_bigrams, n_once, n_twice = summary[:4]
    word_discounts = estimate_discounts(summary[2:])
    uniform_mass = word_discounts[1:] @ [n_once, n_twice, n_words - n_once - n_twice]
    return BroadcastModel(
        layout,
        *word_stats,
        discounts,
        word_discounts,
        n_bigrams=n_bigrams or 1,
        floor=(uniform_mass or 1) / max(n_words + 1, _MIN_VOCABULARY_SIZE),
        frequent_keys=_concat_arrays(map(_unpack_sorted, shard_stats["frequent_keys"])),
        frequent_counts=_concat_arrays(map(_unpack, shard_stats["frequent_counts"])),
    )


def _count_words(
    batches: Iterable[pa.RecordBatch], layout: HashLayout
) -> Iterator[pa.RecordBatch]:
    """Aggregate per-slot counts from shards of either table using `_accumulate_word_counts`."""
    word_counts = np.zeros((len(_WORD_COUNTS), layout.slots), np.int64)
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        counts = _unpack(shard["counts"][0])
        if shard["words"][0].is_valid:
            _, other_words, is_context = _unpack_links(shard)
            has_slot = ~layout.is_rare(other_words)
            _accumulate_word_counts(
                word_counts,
                other_words[has_slot & ~is_context],
                counts[has_slot & ~is_context],
                other_words[has_slot & is_context],
            )
        else:
            for name, bigram_counts in (("singletons", 1), ("keys", counts)):
                contexts, words = layout.words_of(_unpack_sorted(shard[name][0]))
                _accumulate_word_counts(word_counts, contexts, bigram_counts, words)
    used_slots = np.flatnonzero(word_counts.any(axis=0))
    for slot_batch in np.array_split(used_slots, len(used_slots) // 2**16 + 1):
        yield pa.record_batch(
            [slot_batch, *word_counts[:, slot_batch]], ["slot", *_WORD_COUNTS]
        )


def _accumulate_word_counts(
    word_counts: np.ndarray,
    contexts: np.ndarray,
    bigram_counts: np.ndarray | int,
    words: np.ndarray,
) -> None:
    """Add bigram statistics to ``word_counts`` in place.

    For each word, track its occurrences as a context, the number of distinct bigrams it starts
    with counts of 1, 2 and 3+, and its continuation count (the number of distinct bigrams it ends).
    """
    np.add.at(word_counts[0], contexts, bigram_counts)
    np.add.at(
        word_counts.ravel(),
        np.minimum(bigram_counts, 3) * word_counts.shape[1] + contexts,
        1,
    )
    np.add.at(word_counts[-1], words, 1)


def _word_summary(continuation_counts: np.ndarray) -> np.ndarray:
    """Return the vocabulary size, distinct bigram count and continuation `_count_of_counts`."""
    return np.array(
        [
            np.count_nonzero(continuation_counts),
            continuation_counts.sum(),
            *_count_of_counts(continuation_counts),
        ]
    )


def _to_surprisal_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(probabilities) / _SURPRISAL_UNIT)


def _concat_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *arrays])


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of counts equal to 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the frequencies of counts 1 to 4."""
    if count_of_counts.all():
        counts = np.arange(1, 4)
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        discounts = (
            counts - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *_DEFAULT_DISCOUNTS])


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], model: BroadcastModel
) -> Iterator[pa.RecordBatch]:
    """Build per-shard lookup requests, with document IDs, for bigrams that are not broadcast."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            keys, doc_indices = model.layout.keys(
                model.layout.bigrams(batch["text"][rows])
            )
            is_remote = (
                _lookup_counts(keys, model.frequent_keys, model.frequent_counts) == 0
            )
            keys = keys[is_remote]
            doc_indices = doc_indices[is_remote]
            doc_ids = batch["_doc"][rows].to_numpy()
            requests = []
            for shard_id, key_range in model.layout.by_shard(keys):
                has_request = (
                    np.bincount(doc_indices[key_range], minlength=len(doc_ids)) > 0
                )
                local_indices = _pack(
                    (np.cumsum(has_request) - 1)[doc_indices[key_range]]
                )
                requests.append(
                    (
                        shard_id,
                        _pack_sorted(keys[key_range]),
                        local_indices,
                        doc_ids[has_request].tobytes(),
                    )
                )
            if requests:
                yield pa.record_batch(
                    list(zip(*requests)), ["shard", "keys", "owners", "docs"]
                )


def _score_shard(
    shard: pa.Table, requests: pa.Table, model: BroadcastModel, leave_one_out: bool
) -> pa.Table:
    """Return the per-document count and total surprisal of the bigrams requested from one shard."""
    empty = np.zeros(0, np.int64)
    shard_keys = _unpack_sorted(shard["keys"][0]) if len(shard) else empty
    shard_counts = _unpack(shard["counts"][0]) if len(shard) else empty
    has_singletons = len(shard) and not leave_one_out
    singletons = _unpack_sorted(shard["singletons"][0]) if has_singletons else empty
    singleton_counts = np.ones(len(singletons), np.int8)
    results = [(empty, empty, empty)]
    for keys, doc_indices, doc_ids in zip(
        requests["keys"], requests["owners"], requests["docs"]
    ):
        keys = _unpack_sorted(keys)
        doc_indices = _unpack(doc_indices)
        min_counts = (
            1 if leave_one_out else _lookup_counts(keys, singletons, singleton_counts)
        )
        counts = np.maximum(_lookup_counts(keys, shard_keys, shard_counts), min_counts)
        units = np.bincount(doc_indices, model.surprisal(keys, counts, leave_one_out))
        doc_ids = np.frombuffer(doc_ids.as_buffer(), np.int64)
        results.append((doc_ids, np.bincount(doc_indices), units.astype(np.int64)))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["_doc", "words", "units"]
    )


def _lookup_counts(
    keys: np.ndarray, sorted_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up each key's count by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return counts[indices] * (sorted_keys[indices] == keys)


def _pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since their high bytes vary little."""
    byte_width = (
        8
        if values.min(initial=0) < 0
        else int(values.max(initial=1)).bit_length() // 8 + 1
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    packed = [bytes([byte_width])]
    for plane in values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]:
        packed.append(compressor.compress(plane.tobytes()))
        packed.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*packed, compressor.flush()])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_py()
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    planes = np.frombuffer(decompressor.decompress(data[1:]), np.uint8)
    values = np.zeros((len(planes) // data[0], 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(data[0], -1)):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=0))


def _unpack_sorted(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(packed))
