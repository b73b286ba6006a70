import random
from itertools import pairwise

import pytest

from shutterkeep.operators import intervals
from shutterkeep.operators.bisection import bisect_until_fit
from tests.support import collect_sorted_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_range_join_handles_any_interval_length(stressed):
    rng = random.Random(3)
    starts = [rng.randrange(-500, 500) for _ in range(40)]
    spans = [
        (start, start + rng.choice([-1, 0, 15, 16, 599, 10**9])) for start in starts
    ]
    spans += [(LOWEST, HIGHEST), (HIGHEST, HIGHEST), (None, 5), (5, None)]
    points = [*(bound for span in spans for bound in span), *range(-600, 1200, 37)]

    joined_df = intervals.join_intervals(
        stressed.createDataFrame(points, "long"),
        "value",
        stressed.createDataFrame(spans, "low long, high long"),
        "low",
        "high",
    )
    pairs = [
        (point, *span)
        for point in points
        for span in spans
        if None not in (point, *span)
    ]
    assert collect_sorted_rows(joined_df) == sorted(
        pair for pair in pairs if pair[1] <= pair[0] <= pair[2]
    )


def test_find_gaps_handles_adjacent_nested_and_duplicate_intervals(stressed):
    spans = [(1, 50), (2, 3), (2, 3), (10, 12), (51, 60), (62, 62), (62, 64), (70, 80)]
    gaps_df = intervals.find_gaps(
        stressed.createDataFrame(spans, "a long, b long"), [], "a", "b"
    )
    assert collect_sorted_rows(gaps_df) == [(61, 61), (65, 69)]


def test_missing_ids_within_and_across_buckets(stressed):
    ids = [0, 1, 5, 65_535, 65_536, 65_538, 10**6, HIGHEST]
    gaps_df = intervals.missing_ids(stressed.createDataFrame(ids, "long"), "value")
    assert collect_sorted_rows(gaps_df) == [
        (a + 1, b - 1) for a, b in pairwise(ids) if b - a > 1
    ]


def test_range_counts_at_bitmap_word_boundaries(stressed):
    ids = [*random.Random(4).sample(range(300), 200), 10**12]
    bounds = [-70, 0, 1, 63, 64, 65, 127, 128, 299, 10**12, 10**12 + 1]
    ranges = [(a, b) for a in bounds for b in bounds if a <= b]
    counts_df = intervals.count_ids_in_ranges(
        stressed.createDataFrame(ranges, "a long, b long"),
        "a",
        "b",
        stressed.createDataFrame(ids, "long"),
        "value",
        "inside",
    )
    assert collect_sorted_rows(counts_df) == [
        (a, b, sum(a <= value < b for value in ids)) for a, b in ranges
    ]


def reference_bisect(points, low, high, depth=0):
    in_range = [point for point in points if low <= point <= high]
    if len(in_range) <= 4 or low == high:
        return [(low, high, depth, len(in_range))]
    midpoint = (low + high) // 2
    return reference_bisect(in_range, low, midpoint, depth + 1) + reference_bisect(
        in_range, midpoint + 1, high, depth + 1
    )


@pytest.mark.parametrize("high", [3, 4, 514, 3_000_001])
def test_bisection_matches_recursive_reference(stressed, high):
    rng = random.Random(5)
    points = [rng.choice([3, high, rng.randrange(high + 9)]) for _ in range(120)]
    ranges_df = bisect_until_fit(
        stressed.createDataFrame(points, "long"), "value", 3, high, capacity=4
    )
    assert collect_sorted_rows(ranges_df) == reference_bisect(points, 3, high)
