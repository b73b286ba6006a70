import random
from string import ascii_lowercase

from corpus_pipeline import STAGES, run
from shutterkeep.scratch import materialize
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, rate int"


def make_prose(seed):
    """Generate text that alternates a stop word with random words."""
    rng = random.Random(seed)
    return " ".join(
        f"the {''.join(rng.choices(ascii_lowercase, k=7))}" for _ in range(60)
    )


def test_each_stage_transforms_previous_stage_output(spark, true_ids):
    footer = make_prose("footer")
    texts = {n: f"{make_prose(n)}\n{footer}" for n in range(40)}
    texts |= dict.fromkeys(range(40, 60), make_prose("copied"))
    texts |= {
        60: f"{make_prose(1)} and more",
        61: footer,
        62: None,
        63: "",
        64: "$$$ " * 50,
    }
    rows = [(n, text, "en", "web", len(text or ""), 7, 8) for n, text in texts.items()]
    rows.append((65, make_prose(65), None, None, None, 7, 8))
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        outputs[name] = docs = materialize(stage(spark, docs, ""))

    assert collect_sorted_rows(outputs["quality_rules"], "doc_id") == [
        (n,) for n in (0, *range(62), 65)
    ]
    assert collect_sorted_rows(outputs["line_dedup"], "doc_id") == [
        (n,) for n in (0, *range(61), 65)
    ]
    deduped_texts = {n: make_prose(n) for n in (*range(40), 65)} | {
        40: make_prose("copied")
    }
    assert collect_sorted_rows(
        outputs["jaccard_join"], "doc_id", "text", "n_chars", "kept", "rate"
    ) == [(n, text, len(text), 7, 8) for n, text in sorted(deduped_texts.items())]
    mixed_ids = [n for (n,) in collect_sorted_rows(outputs["source_mixing"], "doc_id")]
    assert mixed_ids.count(65) > 1 and set(mixed_ids) < set(deduped_texts)
    assert collect_sorted_rows(docs, "doc_id", "token_ids", "lossless") == [
        (n, true_ids(deduped_texts[n]), True) for n in mixed_ids
    ]


def test_runs_end_to_end_on_sample_and_empty_input(spark, sample_dir, tmp_path):
    assert collect_sorted_rows(
        run(spark, sample_dir()).select("lossless").distinct()
    ) == [(True,)]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()
