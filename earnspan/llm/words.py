"""Vectorized 64-bit hashing of words and shingles (word n-grams) over a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earnspan.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    get_string_buffers,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word shingle at each word and whether it is complete."""
        remaining = np.repeat(self.offsets[1:], self.counts()) - np.arange(
            len(self.hashes)
        )
        rolling_hashes = self.hashes.copy()
        for step in range(1, width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(rolling_hashes), remaining >= width

    def sketches(self, width: int = 5) -> np.ndarray:
        """Return each text's MinHash, which near-duplicates likely share; 0 if it has no words."""
        has_words = self.counts() > 0
        min_hashes = np.zeros(len(self.offsets) - 1, np.int64)
        shingles = self.windows(width)[0].view(np.int64)
        min_hashes[has_words] = np.minimum.reduceat(
            shingles, self.offsets[:-1][has_words]
        )
        return min_hashes

    def signatures(self, width: int = 5, n_permutations: int = 8) -> np.ndarray:
        """Return a digest of ``n_permutations`` MinHash values per text; 0 if it has no words.

        Two digests match with probability equal to the texts' Jaccard similarity raised to
        ``n_permutations``: always for exact duplicates, often for near-duplicates, and almost
        never for texts that only share a passage.
        """
        has_words = self.counts() > 0
        digests = np.zeros(len(self.offsets) - 1, np.uint64)
        shingles = self.windows(width)[0]
        for _ in range(n_permutations):
            min_hashes = np.minimum.reduceat(shingles, self.offsets[:-1][has_words])
            digests[has_words] = mix64(digests[has_words] + min_hashes)
            shingles *= _HASH_MULTIPLIER
        return digests.view(np.int64)

    def repeated(self, width: int) -> np.ndarray:
        """Count the words of each text that are covered by a shingle repeated within that text."""
        shingles, is_complete = self.windows(width)
        positions = np.flatnonzero(is_complete)
        keys = (shingles + self.owners().astype(np.uint64) * _HASH_MULTIPLIER)[
            positions
        ]
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        duplicate_starts = positions[
            np.concatenate([order[duplicates], order[duplicates + 1]])
        ]
        covered = np.zeros(len(shingles), bool)
        for step in range(width):
            covered[duplicate_starts + step] = True
        return segment_sums(covered, self.offsets)


def split_words(texts: pa.Array, *, fold_case: bool = False) -> Words:
    """Split texts into words, treating null as empty. ``fold_case`` lowercases A to Z first."""
    texts = texts.cast(pa.string()).fill_null("")
    space_terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts) if fold_case else texts, "", " "
    )
    data, text_starts = get_string_buffers(space_terminated)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    hashes = _hash_spans(data, starts, ends - starts)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_starts))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(chunks + mix64(byte_offsets)), lengths_to_offsets(n_extra_chunks)
    )
    return mix64(hashes + lengths.astype(np.uint64))
