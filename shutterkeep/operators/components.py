"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the component size, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it."""
    oriented = raw_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return materialize(
        joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return materialize(
        joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or connected to exactly one root."""
    endpoints = edges.select("high").unionAll(edges.select("low").distinct())
    return endpoints.groupBy("high").count().filter(F.col("count") > 1).isEmpty()
