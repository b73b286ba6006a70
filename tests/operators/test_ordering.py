import random

import pytest
from pyspark.sql import functions as F

from shutterkeep.operators import ordering
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_ids_are_dense_and_ordered_regardless_of_partitioning(
    stressed, partitions
):
    values = random.Random(1).sample(range(10**15), 300)
    df = stressed.createDataFrame(values, "long").repartition(partitions)
    numbered_df = ordering.assign_ids(df, [F.desc("value")], start=2**40)
    assert collect_sorted_rows(numbered_df, "id", "value") == list(
        enumerate(sorted(values)[::-1], 2**40)
    )


def test_assign_ids_handles_empty_input(stressed):
    assert ordering.assign_ids(stressed.range(0), ["id"], "number").collect() == []


def test_limit_offset_counts_rows_not_ids(stressed):
    page_df = ordering.limit_offset(
        stressed.range(0, 100, 10), ["id"], offset=8, count=5
    )
    assert collect_sorted_rows(page_df) == [(80,), (90,)]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "stressed"])
def test_window_measures_match_brute_force(request, session, keys):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", None, f"rare{position // 2}"]),
            position,
            rng.randrange(-9, 99),
        )
        for position in range(200)
    ]
    result_df = ordering.with_window_measures(
        request.getfixturevalue(session).createDataFrame(
            rows, "key string, place int, value int"
        ),
        keys,
        ["place"],
        total=ordering.sum_preceding("value"),
        peak=ordering.max_preceding("value"),
        before=ordering.lag_value("value"),
        after=ordering.lead_value("value"),
        rank=ordering.count_preceding(),
        size=ordering.group_size(),
    )

    expected = []
    for key, position, _ in rows:
        group = [row for row in rows if not keys or row[0] == key]
        preceding = [
            value for _, other_position, value in group if other_position < position
        ]
        following = [
            value for _, other_position, value in group if other_position > position
        ]
        lag_and_lead = (preceding or [None])[-1], (following or [None])[0]
        expected.append(
            (
                position,
                sum(preceding),
                max(preceding, default=None),
                *lag_and_lead,
                len(preceding),
                len(group),
            )
        )
    assert collect_sorted_rows(result_df.drop("key", "value")) == expected


def test_row_number_spreads_hot_key_across_partitions(stressed):
    session = stressed.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(60_000).withColumn("key", F.col("id") * 0)
    ranked_df = ordering.with_row_number(skewed_df, ["key"], ["id"], "rank")
    partition_counts_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("rank") == F.col("id") + 1)
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 30_000
