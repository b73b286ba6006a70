"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side has just been deduplicated. These joins therefore detect skew
themselves, using a fixed-size histogram of the key's hash, and salt only the hot buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import long_array

NUM_BUCKETS = 4096
# A bucket is hot if its row count exceeds the mean bucket size by this factor.
SKEW_FACTOR = 4
# Session config: buckets at or below this row count are too small to be worth salting.
MIN_HOT_ROWS_SETTING = "spark.shutterkeep.minHotRows"
MIN_HOT_ROWS = 25_000


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return the histogram bucket for a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS))


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot bucket to the number of splits it needs.

    Scans the key columns once; each task emits at most ``NUM_BUCKETS`` counts.
    """
    bucket_sizes = dict(df.groupBy(hash_bucket(keys)).count().collect())
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))
    )
    split_size = max(
        min_hot_rows, SKEW_FACTOR * sum(bucket_sizes.values()) / NUM_BUCKETS
    )
    return {
        bucket: math.ceil(size / split_size)
        for bucket, size in bucket_sizes.items()
        if size > split_size
    }


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The keys of ``df`` are read
    twice, so materialize it first if it is expensive to compute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    hot_buckets = {} if _will_be_broadcast(lookup_df) else find_hot_buckets(df, keys)
    if not hot_buckets:
        return df.join(lookup_df, list(keys), how)
    df, lookup_df = _salt_hot_keys(
        df, _align_key_types(lookup_df, df, keys), keys, hot_buckets, "_salt"
    )
    return df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side."""
    right = _align_key_types(right, left, keys)
    left_hot_buckets = find_hot_buckets(left, keys)
    right_hot_buckets = find_hot_buckets(right, keys)
    salt_columns = []
    if left_hot_buckets:
        left, right = _salt_hot_keys(left, right, keys, left_hot_buckets, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot_buckets:
        right, left = _salt_hot_keys(
            right, left, keys, right_hot_buckets, "_right_salt"
        )
        salt_columns.append("_right_salt")
    if salt_columns:
        # Small inputs can have a large join fan-out, so small partitions must not be coalesced.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            df.repartition(num_partitions, *keys, *salt_columns) for df in (left, right)
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast threshold, which avoids a shuffle."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= sql_conf.autoBroadcastJoinThreshold()


def _align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys to their types in ``reference_df``, since hashes depend on the type."""
    return df.withColumns(
        {key: F.col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_buckets: dict[int, int],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot rows of ``skewed_df`` and replicate those of ``other_df`` for each salt value.

    The salt is a deterministic hash of the row, so a retried task partitions rows the same way.
    """
    splits_by_bucket = F.map_from_arrays(
        long_array(hot_buckets), long_array(hot_buckets.values())
    )
    num_splits = F.coalesce(
        F.try_element_at(splits_by_bucket, hash_bucket(keys)), F.lit(1)
    )
    hashable_columns = [name for name, dtype in skewed_df.dtypes if "map<" not in dtype]
    salt = F.when(
        num_splits > 1, F.pmod(F.hash(*hashable_columns), num_splits)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), num_splits - 1))
    return skewed_df.withColumn(salt_column, salt), other_df.withColumn(
        salt_column, all_salts
    )
