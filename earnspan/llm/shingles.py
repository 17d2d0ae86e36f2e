"""Build shingle sets and their partition-based signatures for a set similarity join.

Two sets with a Jaccard similarity of at least ``t`` differ in at most ``n (1 - t) / t`` shingles,
where ``n`` is the size of either set. The shingle universe is partitioned by hash into more
segments than that, using the same segments for all sets in a size band. Each set is partitioned
for its own band and for every lower band that could contain a match, so two similar sets always
share the band of the smaller one.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from earnspan.llm.batches import lengths_to_offsets, concat_ranges, segment_sums
from earnspan.llm.words import mix64, split_words

# Maximum set size in each size band. Bands grow geometrically by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))
# Extra segments beyond the pigeonhole minimum, so that expensive ones can be skipped.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.2, 2


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit hashes per text. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest of each set as two independent 64-bit halves."""
        halves = (self.hashes, mix64(self.hashes))
        return tuple(segment_sums(half, self.offsets).view(np.int64) for half in halves)


class SetPartitions(NamedTuple):
    """Sets partitioned into segments, with one partition per set and applicable size band.

    Per partition: the set index, the band, ``is_home`` (whether it is the set's own band), the
    segment count, and ``needed`` (the maximum number of differences in a match, plus one).
    Per segment: the signature and size. ``hashes`` concatenates the shingles of all segments.
    """

    sets: np.ndarray
    bands: np.ndarray
    is_home: np.ndarray
    n_segments: np.ndarray
    needed: np.ndarray
    signatures: np.ndarray
    segment_sizes: np.ndarray
    hashes: np.ndarray

    def deletion_signatures(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return np.repeat(self.signatures, self.segment_sizes) - self.hashes


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct word n-grams, ASCII-lowercased. Shorter texts yield one shingle."""
    words = split_words(texts, fold_case=True)
    hashes, is_shingle = words.windows(shingle_words)
    is_shingle[words.offsets[:-1][words.counts() > 0]] = True
    hashes = hashes[is_shingle]
    offsets = lengths_to_offsets(segment_sums(is_shingle, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return ShingleSets(
        hashes[is_distinct[:-1]],
        lengths_to_offsets(segment_sums(is_distinct[:-1], offsets)),
    )


def partition_sets(sets: ShingleSets, threshold: Fraction) -> SetPartitions:
    """Partition each non-empty set. A segment's signature is the salted sum of its hashes."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes = sets.sizes()
    home_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    min_bands = np.searchsorted(
        _BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator)
    )
    n_partitions = (home_bands - min_bands + 1) * (sizes > 0)
    set_indices = np.repeat(np.arange(len(sizes)), n_partitions)
    bands = concat_ranges(min_bands, n_partitions)
    sizes = sizes[set_indices]
    upper_bounds = _BAND_UPPER_BOUNDS[bands]

    min_segments = upper_bounds * (denominator - numerator) // numerator + 1
    n_segments = (min_segments * (1 + _SPARE_SHARE)).astype(np.int64) + _SPARE_SEGMENTS
    segment_offsets = lengths_to_offsets(n_segments)
    hashes = sets.hashes[concat_ranges(sets.offsets[set_indices], sizes)]
    # Segments are hash ranges, so a sorted set is already in segment order.
    segment_ids = (hashes >> 34).view(np.int64) * np.repeat(n_segments, sizes) >> 30
    segment_ids += np.repeat(segment_offsets[:-1], sizes)
    segment_sizes = np.bincount(segment_ids, minlength=segment_offsets[-1])
    salts = mix64(concat_ranges(bands << 40, n_segments))
    return SetPartitions(
        sets=set_indices,
        bands=bands,
        is_home=bands == home_bands[set_indices],
        n_segments=n_segments,
        needed=np.minimum(sizes, upper_bounds) * (denominator - numerator) // numerator
        + 1,
        signatures=segment_sums(hashes, lengths_to_offsets(segment_sizes)) + salts,
        segment_sizes=segment_sizes,
        hashes=hashes,
    )


def get_size_bands(size: Column, threshold: Fraction) -> Column:
    """Return the ``band`` and ``needed`` values `partition_sets` yields for a set of this size."""
    numerator, denominator = threshold.as_integer_ratio()
    upper_bounds = F.expr(
        f"array({', '.join(f'{bound}L' for bound in _BAND_UPPER_BOUNDS)})"
    )
    home_band = F.size(F.filter(upper_bounds, lambda bound: bound < size))
    min_band = F.size(
        F.filter(upper_bounds, lambda bound: bound * denominator < size * numerator)
    )

    def build_band_struct(band: Column) -> Column:
        scaled_differences = F.least(size, upper_bounds[band]) * (
            denominator - numerator
        )
        needed = F.call_function("div", scaled_differences, F.lit(numerator)) + 1
        return F.struct(band.cast("long").alias("band"), needed.alias("needed"))

    return F.transform(F.sequence(min_band, home_band), build_band_struct)
