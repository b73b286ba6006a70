"""Row numbers and window functions that never move a whole table or a hot key into one task.

Rows are range-partitioned into sorted blocks of similar size and materialized in scratch storage.
Each block is processed independently, and one summary row per block supplies the state needed
across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shutterkeep.functions.columns import (
    ColumnLike,
    as_column,
    long_array,
    zero_if_null,
)
from shutterkeep.operators.skew import hash_bucket, find_hot_buckets
from shutterkeep.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = (1 << 33) - 1


def _split_into_sorted_blocks(
    rows: DataFrame, order: Sequence[ColumnLike]
) -> DataFrame:
    """Sort by ``order`` and add ``_block`` (partition id) and ``_slot`` (row index within it)."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_BITS)
    position_columns = {"_block": F.spark_partition_id(), "_slot": row_index}
    return materialize(rows.orderBy(*order).withColumns(position_columns))


def assign_ids(
    rows: DataFrame, order: Sequence[ColumnLike], name: str = "id", start: int = 1
) -> DataFrame:
    """Assign consecutive ids from ``start``. ``order`` must uniquely identify each row.

    Requires one shuffle and collects one count per block. Each block is sorted by the new column,
    so a table written from the result can be read by id range.
    """
    blocks = _split_into_sorted_blocks(rows, order)
    block_sizes = dict(blocks.groupBy("_block").count().collect())
    preceding_sizes = (
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))
    )
    block_offsets = long_array(accumulate(preceding_sizes, initial=start))
    row_id = F.get(block_offsets, F.col("_block")) + F.col("_slot")
    return blocks.withColumn(name, row_id).drop("_block", "_slot")


def limit_offset(
    rows: DataFrame, order: Sequence[ColumnLike], offset: int, count: int
) -> DataFrame:
    """Return one page of rows. ``offset().limit()`` would pull all earlier pages into one task."""
    ranked = assign_ids(rows, order, "_rank", start=0)
    return ranked.filter(F.col("_rank").between(offset, offset + count - 1)).drop(
        "_rank"
    )


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated block by block.

    ``summarize`` aggregates a block's values into one summary. ``over`` is applied both to the
    values within a block and to a group's block summaries, and ``combine`` merges the two results.
    """

    value: Column
    summarize: Callable[[Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_preceding(value: ColumnLike) -> BlockWindowFunction:
    """Return the sum over the group's preceding rows, or 0 for the first row."""
    return BlockWindowFunction(
        as_column(value),
        summarize=F.sum,
        over=lambda column, window: zero_if_null(
            F.sum(column).over(_preceding_frame(window))
        ),
        combine=lambda within_block, across_blocks: within_block + across_blocks,
    )


def max_preceding(value: ColumnLike) -> BlockWindowFunction:
    """Return the maximum over the group's preceding rows, or null for the first row."""
    return BlockWindowFunction(
        as_column(value),
        summarize=F.max,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def lag_value(value: ColumnLike) -> BlockWindowFunction:
    """Return the previous row's ``value``, or null for the group's first row.

    ``value`` must never be null.
    """
    return BlockWindowFunction(
        as_column(value),
        summarize=lambda column: F.max_by(column, "_slot"),
        over=lambda column, window: F.lag(column).over(window),
        combine=F.coalesce,
    )


def lead_value(value: ColumnLike) -> BlockWindowFunction:
    """Return the next row's ``value``, or null for the group's last row.

    ``value`` must never be null.
    """
    return BlockWindowFunction(
        as_column(value),
        summarize=lambda column: F.min_by(column, "_slot"),
        over=lambda column, window: F.lead(column).over(window),
        combine=F.coalesce,
    )


def count_preceding() -> BlockWindowFunction:
    """Return the number of preceding rows in the group."""
    return sum_preceding(F.lit(1))


def group_size() -> BlockWindowFunction:
    """Return the number of rows in the group."""
    return BlockWindowFunction(
        F.lit(1),
        summarize=F.sum,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        combine=lambda _, across_blocks: across_blocks,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    **measures: BlockWindowFunction
) -> DataFrame:
    """Add window measures over groups of any size. Without keys, the whole table is one group.

    ``order`` must uniquely identify each row within its group. Only hot groups incur the cost of
    being split into blocks; the rest use a regular window. ``rows`` is read more than once, so
    materialize it first if it is expensive to compute.
    """
    if not keys:
        return _compute_windows_by_block(rows, keys, order, measures)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_columns = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    hot_buckets = find_hot_buckets(rows, keys)
    if not hot_buckets:
        return rows.withColumns(window_columns)
    is_hot = hash_bucket(keys).isin(*hot_buckets)
    hot_results = _compute_windows_by_block(rows.filter(is_hot), keys, order, measures)
    return rows.filter(~is_hot).withColumns(window_columns).unionByName(hot_results)


def _compute_windows_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    measures: dict[str, BlockWindowFunction],
) -> DataFrame:
    group_key = F.struct(*keys) if keys else F.lit(0)
    blocks = _split_into_sorted_blocks(
        rows.withColumn("_group", group_key), [*keys, *order]
    )
    block_window = Window.partitionBy("_group", "_block").orderBy("_slot")
    group_window = Window.partitionBy("_group").orderBy("_block")

    summaries = blocks.groupBy("_group", "_block").agg(
        *(
            measure.summarize(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_block_values = F.struct(
        *(
            measure.over(F.col(name), group_window).alias(name)
            for name, measure in measures.items()
        )
    )
    block_states = summaries.select(
        "_group", "_block", cross_block_values.alias("_carried")
    )
    result_columns = [
        measure.combine(
            measure.over(measure.value, block_window), F.col("_carried")[name]
        ).alias(name)
        for name, measure in measures.items()
    ]
    return blocks.join(block_states, ["_group", "_block"]).select(
        *rows.columns, *result_columns
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    indexed = with_window_measures(rows, keys, order, **{name: count_preceding()})
    return indexed.withColumn(name, F.col(name) + 1)
