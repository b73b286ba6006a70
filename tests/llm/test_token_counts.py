import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shutterkeep.llm.token_counts import (
    EDITS_SCHEMA,
    SEGMENT_CHARS,
    apply_edits,
    attach_edits,
    index_tokens,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "re",
    "ll",
    "20",
    "!?",
    "海",
    "😀",
    "é",
    "\xa0",
]


def reference_apply_edits(text, edits):
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def test_counts_stay_exact_across_persisted_edit_batches(
    spark, vocabulary, true_ids, tmp_path
):
    rng = random.Random(3)

    def random_text(*sizes):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice(sizes)))

    def random_edit(text):
        near_boundary = rng.randrange(1, 4) * SEGMENT_CHARS + rng.randrange(6)
        start = rng.choice([0, len(text), near_boundary, rng.randint(0, len(text))])
        return start, rng.choice([0, 0, 1, 2, 300, 5000]), random_text(0, 1, 1, 2, 700)

    texts = [random_text(0, 1, 150, 900) for _ in range(300)]
    indexed = index_tokens(
        spark.createDataFrame(enumerate(texts), "id int, text string"), vocabulary
    )
    for batch_id in range(3):
        edits_per_doc = [
            [random_edit(text) for _ in range(rng.randrange(6))] for text in texts
        ]
        texts = list(map(reference_apply_edits, texts, edits_per_doc))
        edits = spark.createDataFrame(
            enumerate(edits_per_doc), f"id int, edits {EDITS_SCHEMA}"
        )
        edited = apply_edits(indexed.join(edits, "id"), vocabulary).drop("edits")
        edited.write.parquet(f"{tmp_path}/{batch_id}")
        indexed = spark.read.parquet(f"{tmp_path}/{batch_id}")
        assert collect_sorted_rows(indexed, "id", "text", "n_tokens") == [
            (doc_id, text, len(true_ids(text))) for doc_id, text in enumerate(texts)
        ]
    for (tree,) in indexed.select("token_tree").collect():
        assert all(
            tree[n] == tree[2 * n] + tree[2 * n + 1] for n in range(1, len(tree) // 2)
        )


@pytest.mark.parametrize("sentence", ["A very long text. ", "空白のない文章。"])
def test_small_edit_reencodes_only_nearby_segments(
    spark, vocabulary, true_ids, sentence
):
    text = sentence * 50_000
    edits = [(123_456, 3, "changed")]
    docs = spark.createDataFrame([(text, edits)], f"text string, edits {EDITS_SCHEMA}")
    row = apply_edits(index_tokens(docs, vocabulary), vocabulary).first()
    assert row["n_tokens"] == len(true_ids(reference_apply_edits(text, edits)))
    assert 0 < row["n_reencoded_chars"] < 3 * SEGMENT_CHARS


def test_handles_edge_case_rows(spark, vocabulary):
    cases = [
        (None, None, "", 0),
        (None, [(0, None, "new")], "new", 1),
        ("one two", [None, (None, 3, "x")], "one two", 2),
        ("one two", [(-5, 9, None), (99, -1, " three")], "two three", 2),
        *[("gone", [(0, 99, "")], "", 0)] * 2,
    ]
    docs = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, edited string, results int"
    )
    docs = docs.withColumn("n_tokens", F.lit("old"))
    result = apply_edits(index_tokens(docs, vocabulary), vocabulary)
    assert collect_sorted_rows(result, "text", "n_tokens") == collect_sorted_rows(
        docs, "edited", "results"
    )
    assert apply_edits(index_tokens(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_attached_edits_are_deduplicated_and_applied_in_order(stressed, vocabulary):
    docs = stressed.createDataFrame(
        [(1, "b"), (2, "same"), (None, "x")], "doc_id int, text string"
    )
    edit_log = [
        (1, 2, 0, 0, "c "),
        (1, 1, 0, 0, "a "),
        (1, 1, 0, 0, "a "),
        (None, 1, 0, 1, ""),
    ]
    edits = stressed.createDataFrame(
        edit_log, "doc_id int, seq int, start int, length int, replacement string"
    )
    result = apply_edits(
        attach_edits(index_tokens(docs, vocabulary), edits), vocabulary
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_tokens", "n_reencoded_chars"
    ) == [(None, "x", 1, 0), (1, "c a b", 3, 5), (2, "same", 1, 0)]


def test_raises_on_stale_index(spark, vocabulary):
    docs = spark.createDataFrame([("before", [])], f"text string, edits {EDITS_SCHEMA}")
    with pytest.raises(PythonException, match="index it again"):
        apply_edits(
            index_tokens(docs, vocabulary).replace("before", "after"), vocabulary
        ).collect()
