import random
import re
from collections import Counter

import pyarrow.parquet as pq

from shutterkeep.llm.quality import Rule, apply_quality_rules
from shutterkeep.llm.queries import document_quality
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROSE = " ".join(
    f"the harbour{chr(97 + n % 26)} of island{chr(97 + n // 26)}" for n in range(26)
)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_rules(spark, texts, *args, **options):
    docs = spark.createDataFrame(enumerate(texts), "id long, text string")
    return apply_quality_rules(docs, *args, **options).orderBy("id").collect()


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "é",
        "😀 ",
        "#",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x00",
        "\u2028",
    ]
    texts = [
        "".join(rng.choices(fragments[:n], k=80))
        for n in range(2, 13)
        for _ in range(9)
    ]
    long_text = " ".join(str(n % 150_000) for n in range(200_000))
    texts += [None, "", " \n ", "a a a a a", "a a a a a a", "x\nx\nx \n\n\n", long_text]
    assert [
        tuple(row[name] for name in COUNT_COLUMNS)
        for row in run_quality_rules(spark, texts)
    ] == [reference_counts(text) for text in texts]


def test_each_rule_rejects_its_low_quality_example(spark):
    # Synthetic low-quality texts, keyed by the rule each should fail.
    invalid_texts = {
        "too_short": "the cat sat on the mat",
        "repeated_phrases": f"{PROSE} {PROSE}",
        "word_length": PROSE.replace("island", "island" * 9),
        "doubled_words": " ".join(f"{word} {word}" for word in PROSE.split()),
        "symbols": PROSE.replace(" ", " | "),
        "few_letters": PROSE.replace(" ", "1234567 "),
        "capitals": PROSE.upper(),
        "few_stop_words": PROSE.replace("the", "buy").replace("of", "now"),
        "repeated_lines": PROSE + "\nHome" * 4,
        "bullet_lines": PROSE.replace("the ", "\n- the "),
        "cut_off_lines": PROSE.replace(" the ", "...\nthe "),
    }
    valid_row, *invalid_rows = run_quality_rules(
        spark, [PROSE, *invalid_texts.values()]
    )
    assert valid_row["kept"] and valid_row["failed_rules"] == []
    for rule, row in zip(invalid_texts, invalid_rows):
        assert rule in row["failed_rules"] and not row["kept"]


def test_rule_bounds_are_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", "n_words", at_least=0.1, at_most=0.3)]
    texts = ["# " * n_symbols + "w " * (10 - n_symbols) for n_symbols in range(5)]
    assert [row["kept"] for row in run_quality_rules(spark, texts, rules)] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert all(row["kept"] for row in run_quality_rules(spark, [None, "#"], []))


def test_skips_stop_word_rule_for_unsupported_languages(spark):
    text = PROSE.replace("the", "että").replace("of", "ja")
    docs = spark.createDataFrame(
        zip(["fi", "en", None], [text] * 3), "lang string, t string"
    )
    result = apply_quality_rules(docs, text="t", language="lang")
    assert collect_sorted_rows(result, "lang", "kept") == [
        (None, False),
        ("en", False),
        ("fi", True),
    ]


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    schema = "doc_id long, text string, kept int, row int, results int, `a.b` int"
    docs = spark.createDataFrame([(None, None, 7, 8, 9, 10)] * 2, schema)
    result = apply_quality_rules(docs)
    assert result.columns[:6] == docs.columns
    assert (
        collect_sorted_rows(result, "kept", "row", "results", "`a.b`")
        == [(False, 8, 9, 10)] * 2
    )
    assert apply_quality_rules(docs.limit(0)).isEmpty()


def test_sample_is_evaluated_in_one_projection_and_matches_labels(spark, sample_dir):
    data_dir = sample_dir("0.01")
    result = document_quality(spark, data_dir)
    assert not re.search(
        "Exchange|Python|Generate", result._jdf.queryExecution().toString()
    )
    rows_by_id = {row["doc_id"]: row for row in result.collect()}
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    eval_labels = [
        label for label in labels if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    n_correct = sum(
        rows_by_id[label["doc_id"]]["kept"] == bool(label["quality"])
        for label in eval_labels
    )
    assert n_correct >= 0.98 * len(eval_labels)
