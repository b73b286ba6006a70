"""Unique-key operations on whole tables: deduplication, insert-ignore and upsert.

Deduplication uses an aggregation rather than a window, so duplicates of a hot key are partially
aggregated within each task before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true

MAX_KEY_RANGES = 32


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with optional aggregates over the key's rows."""
    return _select_row_per_key(F.min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with optional aggregates over the key's rows."""
    return _select_row_per_key(F.max_by, rows, keys, order, aggregates)


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        selector(F.struct(*value_columns), F.struct(*order)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return deduplicated.select(*columns, *aggregates)


def get_new_rows(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``target``."""
    return first_per_key(incoming, keys, order).join(
        target.select(*keys).distinct(), list(keys), "left_anti"
    )


def insert_ignore(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Append the first incoming row for each new key to ``target``, keeping existing rows as is."""
    return target.unionByName(
        get_new_rows(target, incoming, keys, order).select(*target.columns)
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update or insert ``changes`` into ``target``. Both must have one row per key."""
    unchanged = target.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(changes.select(*target.columns)).select(
        *target.columns
    )


def with_exists_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a flag for whether the key exists in ``other``. ``rows`` must have one row per key."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return rows.join(existing_keys, list(keys), "left").withColumn(
        flag_column, is_true(F.col(flag_column))
    )


def get_ignored_keys(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys for which ``insert_ignore`` drops rows.

    Includes ``incoming_rows``, ``in_target`` and ``ignored_rows`` for each key.
    """
    key_counts = incoming.groupBy(*keys).agg(F.count("*").alias("incoming_rows"))
    inserted_count = F.when(F.col("in_target"), 0).otherwise(1)
    return (
        with_exists_flag(key_counts, target, keys, "in_target")
        .withColumn("ignored_rows", F.col("incoming_rows") - inserted_count)
        .filter(F.col("ignored_rows") > 0)
    )


def get_max_value(rows: DataFrame, column: str, default: int = 0) -> int:
    """Return a column's maximum, such as the last id in use, or ``default`` if there is none."""
    value = rows.agg(F.max(column)).first()[0]
    return default if value is None else value


def key_ranges(rows: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate from a few ranges that cover every integer ``key`` value."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.width_bucket(key, F.lit(min_key), F.lit(max_key + 1.0), MAX_KEY_RANGES)
    ranges = rows.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (F.col(key).between(lower, upper) for _, lower, upper in ranges))
