"""PartEnum signatures for Jaccard similarity.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Sets of comparable
size can only be similar if their Hamming distance is small. For each size band, the shingle domain
is split into partitions and each partition into three parts, and a set gets one signature for its
contents in each pair of parts. Changing all three signatures of a partition takes two differences,
and the partition count is too high for that to happen in every partition, so similar sets always
share a signature.

A pair is matched in the band of its smaller set, so each set gets signatures for every band in
which it could have a match.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shutterkeep.llm.arrays import lengths_to_offsets, positions_in_runs, splitmix64
from shutterkeep.llm.shingles import ShingleSets
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PARTS = 3
# Using more partitions than required lets a set skip its empty and high-frequency signatures.
SPARE_PARTITIONS = Fraction(4, 3)
MIN_PARTITIONS = 32


class Signatures(NamedTuple):
    """Signatures for a batch of sets, with one *entry* per (set, band) pair."""

    values: np.ndarray
    """Signature hashes, ordered by entry: one row per partition, one column per pair of parts."""
    empty: np.ndarray
    """Mask of the ``values`` that cover no shingles."""
    owners: np.ndarray
    """The set index of each entry."""
    partitions: np.ndarray
    """The number of partitions (rows) in each entry."""
    tolerance: np.ndarray
    """The maximum Hamming distance, in shingles, between each entry and a similar set."""

    def posted(self) -> np.ndarray:
        """Return a mask of the signatures to index.

        Empty signatures match many sets, so they are only included when the rest are insufficient.
        """
        non_empty_sufficient = self._outlast(~self.empty)
        return ~self.empty | ~np.repeat(non_empty_sufficient, self.partitions)[:, None]

    def rarest(self, counts: np.ndarray) -> np.ndarray:
        """Apply prefix filtering and return a mask of the shared signatures in each entry's prefix.

        The prefix is the smallest set of rarest signatures that every similar set must overlap.
        ``counts`` is the number of sets that indexed each signature. All entries use the same
        ordering, so two similar entries both select the rarest signature they have in common.
        """
        in_prefix = np.zeros_like(self.empty)
        frequencies = np.where(self.empty, np.iinfo(np.int64).max, counts)
        offsets = lengths_to_offsets(self.partitions)
        for entry in np.flatnonzero(~self._outlast(frequencies == 1)):
            rows = slice(offsets[entry], offsets[entry + 1])
            order = np.lexsort((self.values[rows].ravel(), frequencies[rows].ravel()))
            ranks = np.argsort(order).reshape(-1, PARTS)
            # A partition's first- and last-ranked signatures each raise by one the number of
            # differences needed to miss the whole prefix.
            cutoffs = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
            in_prefix[rows] = ranks <= cutoffs[self.tolerance[entry]]
        return in_prefix & (counts > 1)

    def owners_of(self, mask: np.ndarray) -> np.ndarray:
        """Return the set index of each signature selected by ``mask``."""
        return np.repeat(self.owners, self.partitions * PARTS)[mask.ravel()]

    def _outlast(self, mask: np.ndarray) -> np.ndarray:
        """Return, per entry, whether every similar set must share a signature in ``mask``."""
        n_selected = sum(column.astype(np.int8) for column in mask.T)
        min_differences = (n_selected > 0).astype(np.int8) + (n_selected == PARTS)
        return (
            np.diff(
                lengths_to_offsets(min_differences)[lengths_to_offsets(self.partitions)]
            )
            > self.tolerance
        )


def compute_signatures(sets: ShingleSets, threshold: Fraction) -> Signatures:
    """Compute signatures for each non-empty set. Band ``b`` covers sizes of bit length ``b``."""
    numerator, denominator = threshold.as_integer_ratio()
    own_bands = np.frexp(sets.sizes)[1]
    min_bands = np.frexp(-(-sets.sizes * numerator // denominator))[1]
    n_bands = np.where(sets.sizes > 0, own_bands - min_bands + 1, 0)
    set_indices = np.repeat(np.arange(len(n_bands)), n_bands)
    bands = own_bands[set_indices] - positions_in_runs(n_bands)
    sizes = sets.sizes[set_indices]
    max_match_size = np.where(
        bands == own_bands[set_indices], sizes * denominator // numerator, 2**bands - 1
    )
    max_distance = (
        (sizes + max_match_size)
        * (denominator - numerator)
        // (denominator + numerator)
    )
    partitions_by_band = [
        _count_band_partitions(band, threshold)
        for band in range(bands.max(initial=0) + 1)
    ]
    n_partitions = np.array(partitions_by_band)[bands]

    hash_offsets = lengths_to_offsets(sets.sizes)[set_indices]
    hashes = sets.hashes[np.repeat(hash_offsets, sizes) + positions_in_runs(sizes)]
    high_bits = (hashes >> np.uint64(32)).view(np.int64)
    part_indices = (high_bits * np.repeat(n_partitions * PARTS, sizes)) >> 32
    part_sums = np.zeros(n_partitions.sum() * PARTS, np.uint64)
    np.add.at(
        part_sums,
        np.repeat(lengths_to_offsets(n_partitions * PARTS)[:-1], sizes) + part_indices,
        hashes,
    )
    part_sums = part_sums.reshape(-1, PARTS)
    pair_sums = sum(part_sums.T)[:, None] - part_sums
    salts = positions_in_runs(n_partitions * PARTS) << 6 | np.repeat(
        bands, n_partitions * PARTS
    )
    values = splitmix64(pair_sums + salts.view(np.uint64).reshape(-1, PARTS))
    return Signatures(values, pair_sums == 0, set_indices, n_partitions, max_distance)


def _count_band_partitions(band: int, threshold: Fraction) -> int:
    """Return a partition count above half the maximum distance for the band's largest set."""
    max_distance = (2**band - 1) * (1 - threshold) / threshold
    return max(MIN_PARTITIONS, math.ceil((max_distance + 1) / 2 * SPARE_PARTITIONS))
