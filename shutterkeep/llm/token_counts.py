"""Incremental token counting that avoids re-encoding whole documents after edits.

A document is split into segments at pre-token boundaries, so its token count is the sum of the
segment counts. Two segment trees store the character and token counts. An edit searches the
character tree for the affected segments, including one character of context on each side, which
determines the pre-token boundaries. Only those segments are re-encoded, and only their ancestor
nodes are updated.

The trees are ordinary array columns, so an indexed table can be stored and edited again later.
"""

from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.arrays import map_slices
from shutterkeep.llm.columns import (
    nest_input_columns,
    text_or_empty,
    unnest_input_columns,
    with_fields,
)
from shutterkeep.llm.vocabulary import Vocabulary
from shutterkeep.operators.skew import lookup_join
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SEGMENT_CHARS = 192
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

# Pre-token boundaries that depend only on the two adjacent characters, not on any wider context.
_SAFE_TOKEN_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
)
_TREE_TYPE = pa.list_(pa.int32())
_INDEX_FIELDS = {
    "n_tokens": pa.int64(),
    "char_tree": _TREE_TYPE,
    "token_tree": _TREE_TYPE,
}
_INDEX_SCHEMA = "n_tokens long, char_tree array<int>, token_tree array<int>"


def index_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add each document's ``n_tokens`` and its ``char_tree`` and ``token_tree`` segment trees.

    Null or empty text has zero tokens. Returns one row per input row, including duplicates, so
    empty input gives empty output. Existing columns with an output column's name are overwritten.
    """

    def index_batch(texts: pa.Array) -> pa.Array:
        doc_segments = [_split_segments(doc_text) for doc_text in texts.to_pylist()]
        counts = iter(
            vocabulary.count(
                segment for segments in doc_segments for segment in segments
            ).tolist()
        )
        trees = (
            (
                SumTree.over(list(map(len, segments))),
                SumTree.over([next(counts) for _ in segments]),
            )
            for segments in doc_segments
        )
        rows = [
            (token_tree.total, char_tree.sums, token_tree.sums)
            for char_tree, token_tree in trees
        ]
        return pa.array(rows, pa.struct(_INDEX_FIELDS))

    return with_fields(
        docs, map_slices(text_or_empty(text), index_batch, _INDEX_SCHEMA)
    )


def attach_edits(
    docs: DataFrame, edits: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Add an ``edits`` array column from a table of ``key, seq, start, length, replacement``.

    Edits are deduplicated and sorted by ``seq``, with ties broken by the remaining columns.
    A document's edits are collected into a single value, so apply very long edit logs in batches.
    """
    distinct_edits = edits.select(
        F.col(key).alias("id"), "seq", "start", "length", "replacement"
    ).distinct()
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("seq", "start", "length", "replacement"))
    )
    edits_by_doc = distinct_edits.groupBy("id").agg(
        F.transform(sorted_edits, lambda edit: edit.dropFields("seq")).alias("edits")
    )
    return unnest_input_columns(
        lookup_join(nest_input_columns(docs, id=F.col(key)), edits_by_doc, ["id"]),
        {"edits": F.col("edits")},
    )


def apply_edits(
    indexed_docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    edits: str = "edits",
) -> DataFrame:
    """Apply each row's edits to its text and update the columns added by ``index_tokens``.

    Edits follow ``EDITS_SCHEMA``. Each replaces ``length`` code points at the 0-based ``start``,
    relative to the result of the previous edit. Also adds ``n_reencoded_chars``, the number of
    characters that had to be re-encoded.

    Ranges are clamped to the text. A null length is treated as 0 and a null replacement as empty.
    A null list, edit or start is a no-op. Null text is treated, and returned, as an empty string.
    Returns one row per input row, so empty input gives empty output. Existing columns with an
    output column's name are overwritten.
    """

    def edit_batch(rows: pa.StructArray) -> pa.Array:
        texts = rows.field("text").to_pylist()
        edit_lists = rows.field("edits").to_pylist()
        trees = (
            rows.field(name).to_numpy(False) for name in ("char_tree", "token_tree")
        )
        buffers = [
            _EditBuffer(doc_text, char_sums.tolist(), token_sums.tolist())
            for doc_text, char_sums, token_sums in zip(texts, *trees)
        ]
        for buffer, edit_list in zip(buffers, edit_lists):
            for edit in edit_list or ():
                if edit is not None and edit["start"] is not None:
                    buffer.replace(
                        edit["start"], edit["length"] or 0, edit["replacement"] or ""
                    )
        stale_segments = (
            segment for buffer in buffers for segment in buffer.stale.values()
        )
        counts = iter(vocabulary.count(stale_segments).tolist())
        output_rows = [
            buffer.recounted([next(counts) for _ in buffer.stale]) for buffer in buffers
        ]
        field_types = {
            "edited": pa.string(),
            **_INDEX_FIELDS,
            "n_reencoded_chars": pa.int64(),
        }
        return pa.array(output_rows, pa.struct(field_types))

    edits_col = F.transform(
        edits, lambda edit: F.struct(edit["start"], edit["length"], edit["replacement"])
    )
    text_col = text_or_empty(text).alias("text")
    input_struct = F.struct(
        text_col, "char_tree", "token_tree", edits_col.cast(EDITS_SCHEMA).alias("edits")
    )
    output_schema = f"edited string, {_INDEX_SCHEMA}, n_reencoded_chars long"
    output_columns = {
        name: F.col("results")[name] for name in (*_INDEX_FIELDS, "n_reencoded_chars")
    }
    edited_docs = nest_input_columns(
        indexed_docs, results=map_slices(input_struct, edit_batch, output_schema)
    )
    return unnest_input_columns(
        edited_docs, {text: F.col("results.edited"), **output_columns}
    )


class SumTree:
    """A list-backed segment tree: node ``n`` sums nodes ``2n`` and ``2n + 1``; leaves come last."""

    def __init__(self, sums: list[int]):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def over(cls, leaves: Sequence[int]) -> "SumTree":
        """Build a tree from leaf values, zero-padding the leaves to a power of two."""
        level = [*leaves, *[0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))]
        sums = level
        while len(level) > 1:
            level = [left + right for left, right in zip(level[::2], level[1::2])]
            sums = level + sums
        return cls([0, *sums])

    @property
    def total(self) -> int:
        """The sum of all leaves."""
        return self.sums[1]

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing a position below ``total``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if start + self.sums[node] <= position:
                start += self.sums[node]
                node += 1
        return node - self.width, start, start + self.sums[node]

    def set(self, leaf: int, value: int) -> None:
        """Set a leaf's value and update its ancestors."""
        node = self.width + leaf
        delta = value - self.sums[node]
        while node:
            self.sums[node] += delta
            node //= 2


class _EditBuffer:
    """A document being edited. ``stale`` maps each leaf that needs recounting to its text."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self.text = text
        self.chars = SumTree(char_sums)
        self.tokens = SumTree(token_sums)
        self.stale: dict[int, str] = {}
        if self.chars.total != len(text):
            raise ValueError("a text was changed without apply_edits; index it again")

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Apply one edit and re-split the affected segments."""
        text_length = len(self.text)
        start, end = (
            min(max(offset, 0), text_length)
            for offset in (start, start + max(length, 0))
        )
        first_leaf, region_start, _ = (
            self.chars.find(max(start - 1, 0)) if text_length else (0, 0, 0)
        )
        last_leaf, _, region_end = (
            self.chars.find(min(end, text_length - 1)) if text_length else (0, 0, 0)
        )
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        n_leaves = last_leaf - first_leaf + 1
        if len(region) > 4 * n_leaves * SEGMENT_CHARS:
            self._rebuild(first_leaf, last_leaf, _split_segments(region))
            return
        segments = _split_segments(
            region, max(SEGMENT_CHARS, -(-len(region) // n_leaves))
        )
        for leaf, segment in enumerate(
            segments + [""] * (n_leaves - len(segments)), first_leaf
        ):
            self.chars.set(leaf, len(segment))
            self.stale[leaf] = segment

    def recounted(self, counts: Sequence[int]) -> tuple:
        """Update the stale leaves with their new token counts and return the output row."""
        for leaf, count in zip(self.stale, counts):
            self.tokens.set(leaf, count)
        n_reencoded_chars = sum(map(len, self.stale.values()))
        return (
            self.text,
            self.tokens.total,
            self.chars.sums,
            self.tokens.sums,
            n_reencoded_chars,
        )

    def _rebuild(self, first_leaf: int, last_leaf: int, segments: list[str]) -> None:
        """Rebuild the trees with new leaves for an oversized region, preserving other counts."""
        width = self.chars.width
        stale_texts = map(self.stale.get, range(width))
        leaves = list(
            zip(self.chars.sums[width:], self.tokens.sums[width:], stale_texts)
        )
        leaves[first_leaf : last_leaf + 1] = [
            (len(segment), 0, segment) for segment in segments
        ]
        char_counts, token_counts, texts = zip(*(leaf for leaf in leaves if leaf[0]))
        self.chars, self.tokens = SumTree.over(char_counts), SumTree.over(token_counts)
        self.stale = {
            leaf: segment for leaf, segment in enumerate(texts) if segment is not None
        }


def _split_segments(text: str, min_chars: int = SEGMENT_CHARS) -> list[str]:
    """Split text into one or more segments, all but the last at least ``min_chars`` long."""
    segments, start = [], 0
    while boundary := _SAFE_TOKEN_BOUNDARY.search(
        text, start + min_chars, concurrent=False
    ):
        segments.append(text[start : boundary.start()])
        start = boundary.start()
    return [*segments, text[start:]]
