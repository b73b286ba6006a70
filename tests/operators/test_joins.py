import random

import pytest
from pyspark.sql import functions as F

from shutterkeep.operators import keyed, payloads, skew
from tests.support import collect_sorted_rows


def make_skewed_df(session, seed, schema):
    rng = random.Random(seed)
    rows = [
        (rng.choice([7, None, rng.randrange(30)]), position) for position in range(90)
    ]
    return session.createDataFrame(rows, schema)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_mixed_key_types(stressed, how):
    skewed_df = make_skewed_df(stressed, 1, "key long, place int")
    lookup_df = stressed.createDataFrame(
        [(key, -key) for key in range(5, 20)], "key int, value int"
    )
    assert skew.find_hot_buckets(skewed_df, ["key"])
    assert collect_sorted_rows(
        skew.lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew.lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_skew_join_matches_plain_join(stressed):
    left_df = make_skewed_df(stressed, 1, "key long, a int")
    right_df = make_skewed_df(stressed, 2, "key long, b int")
    assert collect_sorted_rows(
        skew.skew_join(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_lookup_join_spreads_hot_key_across_partitions(stressed):
    skewed_df = stressed.range(3000).withColumn("key", F.col("id") * 0)
    joined_df = skew.lookup_join(
        skewed_df, stressed.range(9).select(F.col("id").alias("key")), ["key"], "inner"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1300


def test_uniform_keys_have_no_hot_buckets(stressed):
    assert skew.find_hot_buckets(stressed.range(500_000), ["id"]) == {}


@pytest.fixture
def load(spark):
    schema = "key int, seq int, value string"
    target_df = spark.createDataFrame([(1, 9, "old")], schema)
    incoming_rows = [(1, 1, "known"), (2, 3, "second"), (2, 2, None), (3, 4, "only")]
    return target_df, spark.createDataFrame(incoming_rows, schema)


def test_insert_ignore_prefers_existing_then_earliest_rows_and_is_idempotent(load):
    target_df, incoming_df = load
    merged_df = keyed.insert_ignore(target_df, incoming_df, ["key"], ["seq"])
    assert collect_sorted_rows(merged_df) == [
        (1, 9, "old"),
        (2, 2, None),
        (3, 4, "only"),
    ]
    assert collect_sorted_rows(
        keyed.insert_ignore(merged_df, incoming_df, ["key"], ["seq"])
    ) == collect_sorted_rows(merged_df)


def test_ignored_keys_match_rows_dropped_by_insert_ignore(load):
    assert collect_sorted_rows(keyed.get_ignored_keys(*load, ["key"])) == [
        (1, 1, True, 1),
        (2, 2, False, 1),
    ]


@pytest.mark.parametrize("broadcast_keys", [4, 100])
def test_payload_join_result_is_independent_of_broadcast_limit(
    stressed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(payloads, "MAX_BROADCAST_KEYS", broadcast_keys)
    attempts_df = stressed.range(90).selectExpr("id AS seq", "id * 2 AS content")
    requested_df = stressed.range(10).selectExpr(
        "id AS row", "greatest(id, 5) * 10 AS seq"
    )
    chunks = payloads.join_payloads_in_chunks(requested_df, attempts_df)
    assert sorted(
        row
        for chunk_df in chunks
        for row in collect_sorted_rows(chunk_df, "row", "content")
    ) == [(row, max(row, 5) * 20) for row in range(9)]
