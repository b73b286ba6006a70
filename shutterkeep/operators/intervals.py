"""Range joins, gap detection and range counts over integers, using equi-joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterkeep.operators.ordering import (
    max_preceding,
    sum_preceding,
    with_window_measures,
)
from shutterkeep.operators.skew import skew_join, lookup_join
from shutterkeep.scratch import materialize

# Each grid level of the range join has cells 2**4 times as wide as the previous level.
_GRID_STEP_BITS = 4
_COARSEST_GRID_BITS = 60
# Gap detection partitions unique ids into buckets of width 2**16.
_ID_BUCKET_BITS = 16


def join_intervals(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every interval that contains it, with both bounds inclusive.

    Each interval is binned on the coarsest grid whose cell width does not exceed its length, so it
    overlaps at most 17 cells regardless of length. Each point probes one cell per grid level in
    use, and there are at most 16 levels.
    """
    length = F.col(end_col).cast("decimal(20,0)") - F.col(start_col) + 1
    grid_level = F.floor(F.log2(length) / _GRID_STEP_BITS) * _GRID_STEP_BITS
    gridded = intervals.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_grid", F.least(grid_level, F.lit(_COARSEST_GRID_BITS)).cast("int")
    )
    grid_levels = [row["_grid"] for row in gridded.select("_grid").distinct().collect()]

    cells = gridded.withColumn(
        "_cell", F.explode(F.sequence(_grid_cell(start_col), _grid_cell(end_col)))
    )
    probes = (
        points.filter(F.col(point_col).isNotNull())
        .withColumn("_grid", F.explode(F.lit(grid_levels).cast("array<int>")))
        .withColumn("_cell", _grid_cell(point_col))
    )
    return (
        skew_join(probes, cells, ["_grid", "_cell"])
        .filter(F.col(point_col).between(F.col(start_col), F.col(end_col)))
        .drop("_grid", "_cell")
    )


def _grid_cell(column: str) -> Column:
    return F.call_function("shiftright", F.col(column), F.col("_grid"))


def find_gaps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the maximal gaps between each group's intervals, as ``gap_start`` and ``gap_end``.

    All bounds are inclusive. Intervals may be adjacent, overlapping or duplicated.
    """
    longest_per_start = materialize(
        intervals.groupBy(*keys, start_col).agg(F.max(end_col).alias(end_col))
    )
    return (
        with_window_measures(
            longest_per_start, keys, [start_col], _reached=max_preceding(end_col)
        )
        .filter(F.col(start_col) - 1 > F.col("_reached"))
        .select(*keys, *_gap_bounds("_reached", start_col))
    )


def missing_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the maximal ranges of ids missing between the min and max of a unique id column."""
    ids = df.select(id_col, F.shiftright(id_col, _ID_BUCKET_BITS).alias("_stretch"))
    gaps_within_buckets = (
        ids.withColumn(
            "_before",
            F.lag(id_col).over(Window.partitionBy("_stretch").orderBy(id_col)),
        )
        .filter(F.col(id_col) - 1 > F.col("_before"))
        .select(*_gap_bounds("_before", id_col))
    )
    bucket_bounds = ids.groupBy("_stretch").agg(
        F.min(id_col).alias("low"), F.max(id_col).alias("high")
    )
    return gaps_within_buckets.unionByName(find_gaps(bucket_bounds, [], "low", "high"))


def _gap_bounds(prev_col: str, next_col: str) -> tuple[Column, Column]:
    return (F.col(prev_col) + 1).alias("gap_start"), (F.col(next_col) - 1).alias(
        "gap_end"
    )


def count_ids_in_ranges(
    ranges: DataFrame,
    start_col: str,
    stop_col: str,
    ids: DataFrame,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of ids in ``[start_col, stop_col)``, to each range.

    Ranges must be distinct and ids unique. The count is the difference between the ranks of the two
    bounds, so long or overlapping ranges cost no more than short ones. Ids are packed into a bitmap
    of 64-bit words before the shuffle.
    """
    signed_bounds = F.array(
        F.struct(F.col(start_col).alias("_bound"), F.lit(-1).alias("_sign")),
        F.struct(F.col(stop_col).alias("_bound"), F.lit(1).alias("_sign")),
    )
    bounds = materialize(
        ranges.select("*", F.inline(signed_bounds)).withColumn(
            "_word", _word_index("_bound")
        )
    )
    bitmap = materialize(
        ids.select(
            _word_index(id_col).alias("_word"),
            _shift_to_bit_offset(1, id_col).alias("_bits"),
        )
        .unionByName(bounds.select("_word", F.lit(0).alias("_bits")))
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_bits"))
    )
    ranked = with_window_measures(
        bitmap, [], ["_word"], _earlier=sum_preceding(F.bit_count("_bits"))
    )
    lower_bits = F.col("_bits").bitwiseAND(
        F.bitwise_not(_shift_to_bit_offset(-1, "_bound"))
    )
    rank = F.col("_earlier") + F.bit_count(lower_bits)
    return (
        lookup_join(bounds, ranked, ["_word"], "inner")
        .groupBy(*ranges.columns)
        .agg(F.sum(F.col("_sign") * rank).alias(output_col))
    )


def _word_index(column: str) -> Column:
    return F.shiftright(column, 6)


def _shift_to_bit_offset(pattern: int, column: str) -> Column:
    """Shift ``pattern`` left by the value's bit offset within its 64-bit word."""
    bit_offset = F.col(column).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(pattern).cast("bigint"), bit_offset)
