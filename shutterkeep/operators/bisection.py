"""Recursive bisection of an integer range until each subrange fits a maximum point count."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize

LEVELS_PER_PASS = 9
_RANGE_COLUMNS = ["low", "high", "depth"]


def bisect_until_fit(
    points: DataFrame, value_col: str, low: int, high: int, capacity: int
) -> DataFrame:
    """Return the leaf ranges of ``[low, high]`` as ``low``, ``high``, ``depth`` and ``points``.

    A range is bisected while it contains more than ``capacity`` points and spans more than one
    value. Empty ranges are included. Each pass counts several levels at once, and the next pass
    only processes the ranges that are still over capacity.
    """
    root_range = {
        "low": F.lit(low).cast("bigint"),
        "high": F.lit(high).cast("bigint"),
        "depth": F.lit(0),
    }
    by_value = points.filter(F.col(value_col).between(low, high)).groupBy(
        F.col(value_col).alias("value")
    )
    value_counts = materialize(
        by_value.agg(F.count("*").alias("points")).withColumns(root_range)
    )
    needs_split = (F.col("points") > capacity) & (F.col("low") < F.col("high"))

    count_dfs = [
        value_counts.agg(zero_if_null(F.sum("points")).alias("points")).withColumns(
            root_range
        )
    ]
    for depth in range(0, (high - low).bit_length(), LEVELS_PER_PASS):
        value_counts, range_counts = _descend(value_counts, depth)
        count_dfs.append(range_counts)
        pending_ranges = range_counts.filter(
            needs_split & (F.col("depth") == depth + LEVELS_PER_PASS)
        )
        if pending_ranges.isEmpty():
            break
        value_counts = materialize(
            lookup_join(value_counts, pending_ranges, ["low"], "left_semi")
        )

    all_counts = reduce(DataFrame.unionByName, count_dfs)
    children = all_counts.filter(needs_split).select(F.inline(_split_range()))
    nodes = count_dfs[0].unionByName(
        children.join(all_counts, _RANGE_COLUMNS, "left").fillna({"points": 0})
    )
    return nodes.filter(~needs_split).select(*_RANGE_COLUMNS, "points")


def _midpoint() -> Column:
    return F.shiftright(F.col("low") + F.col("high"), 1)


def _range_struct(low: Column, high: Column, depth: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"), depth.alias("depth"))


def _split_range() -> Column:
    child_depth = F.col("depth") + 1
    return F.array(
        _range_struct(F.col("low"), _midpoint(), child_depth),
        _range_struct(_midpoint() + 1, F.col("high"), child_depth),
    )


def _descend(value_counts: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Bisect each value's range ``LEVELS_PER_PASS`` more times.

    Returns the values with their deepest range, and the point count of every range visited.
    """
    in_lower_half = F.col("value") <= _midpoint()
    low = F.when(in_lower_half, F.col("low")).otherwise(_midpoint() + 1)
    high = F.when(in_lower_half, _midpoint()).otherwise(F.col("high"))
    levels = range(depth + 1, depth + LEVELS_PER_PASS + 1)
    paths = value_counts
    for level in levels:
        paths = paths.withColumns(
            {"low": low, "high": high, f"low{level}": low, f"high{level}": high}
        )
    bound_cols = [f"{side}{level}" for level in levels for side in ("low", "high")]
    level_ranges = [
        _range_struct(F.col(f"low{level}"), F.col(f"high{level}"), F.lit(level))
        for level in levels
    ]
    range_counts = (
        paths.groupBy(*bound_cols)
        .agg(F.sum("points").alias("points"))
        .select(F.inline(F.array(*level_ranges)), "points")
        .groupBy(*_RANGE_COLUMNS)
        .agg(F.sum("points").alias("points"))
    )
    assigned_values = paths.select(
        "value", "points", F.inline(F.array(level_ranges[-1]))
    )
    return assigned_values, materialize(range_counts)
