"""Byte-level BPE encoding and decoding for DataFrames.

Both are map-only operations with no shuffle. The vocabulary, whose size is fixed by the rank file,
is serialized in the task closure. Each task processes a few megabytes of text at a time.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shutterkeep.llm.arrays import list_lengths, map_slices
from shutterkeep.llm.columns import text_or_empty, with_fields
from shutterkeep.llm.vocabulary import Vocabulary
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

RANK_FILE = "byte_bpe_50k.tiktoken"
_PACKED_ID = np.dtype("<u4")


def load_vocabulary(rank_file: str | None = None) -> Vocabulary:
    """Load a vocabulary from a rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    if rank_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Pass a rank file, or set TOKENIZER_DIR to the folder that has one."
            )
        rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return Vocabulary.from_rank_file(rank_file)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    packed: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, binary little-endian uint32 values as used in training
    shards. With ``verify``, the ids are also decoded and ``lossless`` indicates whether the round
    trip reproduced the text. Null or empty text has no tokens. Each input row, including
    duplicates, produces one output row, so empty input gives empty output. Output columns overwrite
    input columns of the same name.
    """

    def encode(texts: pa.Array) -> pa.Array:
        token_ids = vocabulary.encode(texts.to_pylist())
        results = {
            "n_tokens": list_lengths(token_ids).astype(np.int64),
            "token_ids": _pack_ids(token_ids) if packed else token_ids,
        }
        if verify:
            results["lossless"] = pc.equal(
                vocabulary.decode(token_ids), texts.cast(pa.binary())
            )
        return pa.record_batch(results).to_struct_array()

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    if verify:
        schema += ", lossless boolean"
    return with_fields(docs, map_slices(text_or_empty(text_col), encode, schema))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids (array or packed binary) into a binary ``decoded`` column.

    The output is binary because a truncated sequence may end mid-character. A null or empty
    sequence decodes to empty bytes; a null, unknown or incomplete id makes the result null. Each
    input row produces one output row, so empty input gives empty output. An existing ``decoded``
    column is overwritten.
    """
    packed = df.select(ids_col).schema[0].dataType == BinaryType()

    def decode(values: pa.Array) -> pa.Array:
        return vocabulary.decode(_unpack_ids(values) if packed else values)

    return df.withColumn("decoded", map_slices(F.col(ids_col), decode, "binary"))


def _pack_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    rows = np.split(
        token_ids.flatten().to_numpy().astype(_PACKED_ID),
        np.cumsum(list_lengths(token_ids)),
    )
    return pa.array([row.tobytes() for row in rows[:-1]], pa.binary())


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    rows = [
        [None] if len(row) % _PACKED_ID.itemsize else np.frombuffer(row, _PACKED_ID)
        for row in packed.fill_null(b"").to_pylist()
    ]
    return pa.array(rows, pa.list_(pa.uint32()))
