import hashlib
import random
import struct

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterkeep.llm.bpe import decode_tokens, encode_texts
from shutterkeep.llm.queries import token_round_trip
from shutterkeep.llm.vocabulary import MAX_MATRIX_WIDTH, Vocabulary
from tests.support import collect_sorted_rows

EDGE_CASE_TEXT = st.text(
    "aeinst'dlvrm 01\n\r\t\x0b\x1c\x85\xa0\u2028\u3000é́ß海😀.=-\x00"
)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x52F)), max_size=20)
)
def test_batch_encoding_matches_reference_tokenizer(vocabulary, true_ids, texts):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == list(map(true_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [MAX_MATRIX_WIDTH, MAX_MATRIX_WIDTH + 1, 30_000])
def test_long_pre_tokens_match_reference_merge_order(vocabulary, true_ids, length):
    letters = "".join(random.Random(length).choices("etaoin", k=length))
    texts = [letters, "a" * length, "=" * length, " " * length, "海" * (length // 3)]
    assert vocabulary.encode(texts).to_pylist() == list(map(true_ids, texts))


def test_ties_merge_leftmost_pair_and_exact_token_matches_skip_merging():
    byte_tokens = {bytes([byte]): byte for byte in range(256)}
    small_vocab = Vocabulary(
        byte_tokens | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    )
    assert small_vocab.encode(["aaa", "abc", "xyz", "xyzx"]).to_pylist() == [
        [257, 97],
        [97, 256],
        [259],
        [120, 121, 122, 120],
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, true_ids, packed):
    texts = [None, "", "<|endoftext|>", "twice", "twice", "long text " * 300_000]
    docs = spark.createDataFrame(
        [(None, text, "old", "old", 1) for text in texts],
        "doc_id long, text string, n_tokens string, decoded string, results int",
    )
    result = decode_tokens(encode_texts(docs, vocabulary, packed=packed), vocabulary)
    rows = result.select("n_tokens", "decoded", "results").collect()
    assert list(map(tuple, rows)) == [
        (len(true_ids(t)), (t or "").encode(), 1) for t in texts
    ]
    assert decode_tokens(encode_texts(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    def decode(values, data_type):
        df = spark.createDataFrame(
            [(value,) for value in values], f"token_ids {data_type}"
        )
        return [row["decoded"] for row in decode_tokens(df, vocabulary).collect()]

    id_lists = [None, [], [64], [64, None], [-1], [10**6]]
    assert decode(id_lists, "array<long>") == [b"", b"", b"a", None, None, None]
    assert decode([None, b"@\0\0\0", b"@\0", b"\xff" * 4], "binary") == [
        b"",
        b"a",
        None,
        None,
    ]


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, true_ids):
    def expected_row(doc):
        ids = true_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    docs = pq.read_table(f"{sample_dir('0.01')}/documents.parquet").to_pylist()
    assert collect_sorted_rows(token_round_trip(spark, sample_dir("0.01"))) == sorted(
        map(expected_row, docs)
    )
