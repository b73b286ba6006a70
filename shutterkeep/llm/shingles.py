"""Compute word shingles for a batch of texts as sorted sets of 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shutterkeep.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    run_starts,
    splitmix64,
)
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """The concatenated shingle hashes of all texts, and the number of hashes per text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest per text. Identical shingle sets have identical digests."""
        sets = np.split(self.hashes, np.cumsum(self.sizes))[:-1]
        return [xxhash.xxh3_128_digest(set_hashes.tobytes()) for set_hashes in sets]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, ignoring ASCII case.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    Texts must not be null.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero padding stops windows from crossing text boundaries and fills the windows of short texts.
    positions = np.arange(len(text_indices)) + text_indices * width
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes[words.indices.to_numpy()]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= _ROLLING_HASH_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]

    n_words = np.bincount(text_indices, minlength=len(texts))
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    is_window_start = positions_in_runs(n_words) < n_windows[text_indices]
    hashes = splitmix64(window_hashes[positions[is_window_start]])
    text_indices = text_indices[is_window_start]
    for set_hashes in np.split(hashes, lengths_to_offsets(n_windows)):
        set_hashes.sort()
    is_first = run_starts(text_indices, hashes)
    return ShingleSets(
        hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
    )


def compute_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, computed from shared shingles only.

    The result is dense, so the number of sets must be bounded.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    is_first = run_starts(sets.hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.owners[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = (1 << 22) // n_sets
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        low, high = np.searchsorted(columns, [start, start + chunk_size])
        incidence = np.zeros((n_sets, columns[high - 1] - start + 1), np.float32)
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sets.sizes)
    return intersection_sizes
