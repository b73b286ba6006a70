"""A deterministic train/test split based only on the id, so it is stable across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_EVERY = 5


def assign_split(id_col: str, label_col: str) -> Column:
    """Return ``unknown`` for unlabeled rows, ``test`` for every fifth id, otherwise ``train``."""
    return (
        F.when(F.col(label_col).isNull(), "unknown")
        .when(F.col(id_col) % TEST_EVERY == 0, "test")
        .otherwise("train")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows whose ``role`` column equals ``split``."""
    return df.filter(F.col("role") == split)
