import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shutterkeep.operators import containment, cover
from shutterkeep.operators.bloom import build_bloom_filter, with_bloom_test
from shutterkeep.operators.components import connected_components
from shutterkeep.operators.terms import find_frequent_values
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("queries_per_key", [1, 1000])
def test_containment_join_finds_all_matches_at_any_key_depth(
    stressed, monkeypatch, queries_per_key
):
    monkeypatch.setattr(containment, "MAX_QUERIES_PER_KEY", queries_per_key)
    rng = random.Random(6)
    texts = [rng.sample("abcdefgh", rng.randrange(7)) for _ in range(60)]
    queries = sorted(
        {tuple(sorted(rng.sample("abcdefgz", size % 5))) for size in range(90)}
    )

    matches_df = containment.join_contained(
        stressed.createDataFrame(enumerate(texts), "text_id int, words array<string>"),
        stressed.createDataFrame(
            enumerate(queries), "query_id int, words array<string>"
        ),
    )
    assert collect_sorted_rows(matches_df, "text_id", "query_id") == [
        (text_id, query_id)
        for text_id, text in enumerate(texts)
        for query_id, query in enumerate(queries)
        if query and set(query) <= set(text)
    ]


def test_containment_join_does_not_truncate_long_texts_or_queries(spark):
    words = [f"word{number}" for number in range(20_000)]
    matches_df = containment.join_contained(
        spark.createDataFrame(
            [(1, words), (2, words[:-1])], "text_id int, words array<string>"
        ),
        spark.createDataFrame(
            [(1, words), (2, words[-1:])], "query_id int, words array<string>"
        ),
    )
    assert collect_sorted_rows(matches_df) == [(1, 1), (1, 2)]


@pytest.mark.parametrize("contenders", [2, 20])
def test_greedy_cover_matches_sequential_reference(spark, monkeypatch, contenders):
    monkeypatch.setattr(cover, "CONTENDERS", contenders)
    rng = random.Random(7)
    sets = {
        set_id: set(rng.sample(range(40), rng.choice([3, 9]))) for set_id in range(30)
    }
    memberships = [(set_id, element) for set_id in sets for element in sets[set_id]] * 2

    expected, covered = [], set()
    while gain := max(len(elements - covered) for elements in sets.values()):
        best_set_id = min(
            set_id for set_id in sets if len(sets[set_id] - covered) == gain
        )
        covered |= sets[best_set_id]
        expected.append((len(expected) + 1, best_set_id, gain, len(covered)))
    memberships_df = spark.createDataFrame(memberships, "name long, element int")
    assert (
        collect_sorted_rows(
            cover.greedy_cover(memberships_df, "name", "element", picks=99)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            cover.greedy_cover(memberships_df, "name", "element", picks=2)
        )
        == expected[:2]
    )


@pytest.mark.parametrize("session", ["spark", "stressed"])
def test_connected_components_on_chain_star_and_ring_graphs(request, session):
    nodes = random.Random(8).sample(range(10**12), 240)
    chain = nodes[:150]
    star = nodes[150:230]
    ring = nodes[230:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring[:2]),
    ]
    edges_df = request.getfixturevalue(session).createDataFrame(edges, "a long, b long")
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == sorted(
        expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_df = build_bloom_filter(spark.range(0, 200_000, 2), "id")
    probed_df = with_bloom_test(spark.range(200_000), "id", bloom_df, "maybe")
    hits_by_parity = dict(
        probed_df.groupBy(F.col("id") % 2).agg(F.count_if("maybe")).collect()
    )
    assert hits_by_parity[0] == 100_000
    assert hits_by_parity[1] < 1_500
    assert bloom_df.count() * len(bloom_df.columns) < 100_000 / 4


def test_frequent_values_threshold_is_inclusive(spark):
    id_col = F.col("id")
    value_col = F.when(id_col % 100 == 0, "at").when(id_col % 101 == 1, "under")
    df = spark.range(0, 20_000, 1, 5).select(
        value_col.otherwise(F.hex(id_col)).alias("value")
    )
    assert collect_sorted_rows(find_frequent_values(df, "value", 0.01, "count")) == [
        ("at", 200)
    ]
