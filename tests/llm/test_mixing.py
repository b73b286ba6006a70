import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from shutterkeep.llm.mixing import mix_sources, poisson_quantile
from shutterkeep.llm.queries import mixed_documents
from tests.support import collect_sorted_rows


def reference_quantile(probability, mean):
    pmf = (math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


def corpus(spark):
    source = (
        "CASE WHEN id < 18000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(22_000).selectExpr(
        "id AS doc_id", source, "IF(id < 18000, 1, 9) AS size"
    )


def test_poisson_quantile_inverts_cdf(spark):
    means = (1e-9, 0.3, 1.0, 7.5, 2000.0)
    probabilities = (1e-12, 0.1, 0.5, 0.9, 0.999999)
    cases = [(probability, mean) for probability in probabilities for mean in means]
    df = spark.createDataFrame(cases, "chance double, mean double")
    result = df.withColumn("n", poisson_quantile(F.col("chance"), F.col("mean")))
    assert collect_sorted_rows(result) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_poisson_sampling_matches_source_weights(stressed):
    rows = mix_sources(
        corpus(stressed), {"web": 1, "books": 2, None: 1, "absent": 5}
    ).collect()
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == pytest.approx(
        {"web": 5500, "books": 11_000, None: 5500}, rel=0.05
    )
    copy_counts = Counter(row["doc_id"] for row in rows if row["source"] == "books")
    variance = sum((copy_counts[n] - 5.5) ** 2 for n in range(18_000, 20_000)) / 2000
    assert variance == pytest.approx(5.5, rel=0.1)
    assert len({(row["doc_id"], row["copy_no"]) for row in rows}) == len(rows)


def test_sampling_rates_depend_on_temperature_size_and_epochs(spark):
    rates = mix_sources(corpus(spark), epochs=2).select("source", "rate").distinct()
    assert dict(rates.collect()) == pytest.approx(
        {"web": 22 / 15, "books": 4.4, None: 4.4}
    )
    by_size = mix_sources(corpus(spark), {"web": 1, "books": 1}, size="size")
    assert dict(by_size.select("source", "rate").distinct().collect()) == {
        "web": 1.5,
        "books": 1.5,
    }


def test_row_order_is_shuffled_and_depends_only_on_seed(spark):
    def collect_ids(docs, **options):
        return [row["doc_id"] for row in mix_sources(docs, **options).collect()]

    ids = collect_ids(corpus(spark))
    assert (
        ids
        == collect_ids(corpus(spark).repartition(5))
        != collect_ids(corpus(spark), seed=1)
    )
    assert sum(a < b for a, b in pairwise(ids)) == pytest.approx(len(ids) / 2, rel=0.03)
    assert sum(a == b for a, b in pairwise(ids)) < 10


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_same_id_are_sampled_and_shuffled_independently(
    spark, doc_id
):
    docs = spark.range(6000).select(
        F.lit(doc_id).cast("long").alias("doc_id"),
        F.lit("web").alias("source"),
        F.hex("id").alias("text"),
    )
    rows = mix_sources(docs).collect()
    assert (
        len({row["shuffle_key"] for row in rows})
        == len(rows)
        == pytest.approx(6000, rel=0.05)
    )
    assert len({row["text"] for row in rows}) == pytest.approx(
        6000 * (1 - 1 / math.e), rel=0.05
    )


def test_duplicate_rows_get_same_copy_count(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x")] * 3, "doc_id long, source string, text string"
    )
    assert set(
        Counter(collect_sorted_rows(mix_sources(docs, epochs=9), "copy_no")).values()
    ) == {3}


def test_handles_edge_case_rows(spark):
    schema = "doc_id long, source string, text string, rate string, draw int, row int"
    rows = [
        (None, "a", "x" * 10**6),
        (None, "a", None),
        (None, "a", ""),
        (1, "hollow", ""),
    ]
    docs = spark.createDataFrame([(*row, "old", 1, 2) for row in rows], schema)
    mixed = mix_sources(docs, size=F.length("text"), epochs=9)
    copy_counts = Counter(
        collect_sorted_rows(mixed, F.length("text"), "source", "rate", "draw", "row")
    )
    assert set(copy_counts) == {(length, "a", 9.0, 1, 2) for length in (None, 0, 10**6)}
    assert len(set(copy_counts.values())) > 1
    assert mix_sources(docs.limit(0)).isEmpty() and mix_sources(docs, {}).isEmpty()


def test_mixes_sample_without_python_udfs(spark, sample_dir):
    mixed = mixed_documents(spark, sample_dir("0.01"))
    assert mixed.count() == pytest.approx(1000, rel=0.15)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
