"""Batched byte-level BPE, run on executors by ``bpe`` and ``token_counts``.

The distinct pre-tokens of a batch are bucketed by length into padded matrices. In each iteration,
every row merges its leftmost lowest-ranked pair, the matrix is compacted by one column, the two
changed pairs are looked up in a hash table, and rows with no remaining merges are removed.
"""

import base64
import heapq
from collections.abc import Iterable, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shutterkeep.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern expected by the public byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Merging a row is quadratic in its width, so longer pre-tokens use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 1024

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            insertable = np.flatnonzero(self._merged[slots] == _NO_MERGE)
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]], self._merged[slots[inserted]] = (
                keys[inserted],
                merged[inserted],
            )
            keys, merged, slots = (
                np.delete(array, inserted) for array in (keys, merged, slots)
            )
            slots = (slots + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, which is also the merged token's id."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._keys[probe_slots] != keys[pending])
                & (self._merged[probe_slots] != _NO_MERGE)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's key and its initial slot, using Fibonacci hashing."""
        keys = (left.astype(np.int64) << 32) | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class Vocabulary:
    """A byte-level BPE vocabulary. All 256 bytes need a rank so that any text can be encoded."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._ranks = dict(ranks)
        self._pairs = PairTable(ranks)

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Executors need no access to it."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text. Special-token strings are encoded as ordinary text."""
        encoded_pieces, piece_indices, counts = self._encode_distinct(texts)
        return to_list_array(encoded_pieces.take(piece_indices).flatten(), counts)

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._encode_distinct(texts)[2]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(to_list_array(tokens, list_lengths(ids)), b"")

    def _encode_distinct(
        self, texts: Iterable[str]
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Encode each distinct pre-token once.

        Returns their token ids, the dictionary index of each occurrence, and token counts per text.
        """
        pattern = regex.compile(SPLIT_PATTERN)
        # Releasing the GIL on every match would double the run time.
        pieces_per_text = [pattern.findall(text, concurrent=False) for text in texts]
        dict_array = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.binary()
        ).dictionary_encode()
        encoded_pieces = self._encode_pieces(dict_array.dictionary)
        piece_indices = dict_array.indices.to_numpy()
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces_per_text), np.int64)
        )
        return (
            encoded_pieces,
            piece_indices,
            np.diff(
                lengths_to_offsets(list_lengths(encoded_pieces)[piece_indices])[
                    text_offsets
                ]
            ),
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        # A pre-token in the vocabulary encodes as one token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_PAD).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        widths = np.where(
            vocab_ids == _PAD, 1 << np.ceil(np.log2(lengths)).astype(np.int64), 0
        )
        bucket_indices = [np.flatnonzero(widths == 0)]
        results = [
            to_list_array(vocab_ids[bucket_indices[0]], np.ones_like(bucket_indices[0]))
        ]
        for width in np.unique(widths[widths > 0]):
            bucket_indices.append(np.flatnonzero(widths == width))
            bucket = pieces.take(bucket_indices[-1]).to_numpy(zero_copy_only=False)
            if width > MAX_MATRIX_WIDTH:
                results.append(
                    pa.array(map(self._merge_long, bucket), pa.list_(pa.int32()))
                )
                continue
            matrix = np.full((len(bucket), width + 1), _PAD, np.int32)
            byte_mask = np.arange(width + 1) < lengths[bucket_indices[-1], None]
            matrix[byte_mask] = self._byte_ids[
                np.frombuffer(b"".join(bucket), np.uint8)
            ]
            merged = self._merge_rows(matrix)
            results.append(
                to_list_array(merged[merged != _PAD], (merged != _PAD).sum(axis=1))
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(bucket_indices))
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding and the sentinel at index -1."""
        result = np.full_like(ids, _PAD)
        source_rows = np.arange(len(ids))
        ranks = self._pairs.ranks(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            result[source_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            ids, ranks, source_rows, merge_pos, min_ranks = (
                array[can_merge]
                for array in (ids, ranks, source_rows, merge_pos, min_ranks)
            )
            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._pairs.ranks(
                min_ranks, ids[rows, merge_pos + 1]
            )
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], min_ranks
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one pre-token in O(n log n), using a heap and a linked list of token offsets."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := next_start[start]) < size:
                rank = self._ranks.get(piece[start : next_start[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, next_start[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = (
                    end,
                    _PAD,
                    start,
                )
                push_pair(prev_start[start])
                push_pair(start)
        return [
            self._ranks[piece[offset : next_start[offset]]]
            for offset in range(size)
            if next_start[offset] != _PAD
        ]
