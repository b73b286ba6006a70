"""Capacity and migration planning for the file servers. These jobs do not modify any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import floor_divide
from shutterkeep.functions.layout import MIRROR_ROOT, STORE_ROOT
from shutterkeep.functions.urls import base_name, extension
from shutterkeep.operators.mirror import get_listed_files, with_canonical_path
from shutterkeep.operators.ordering import sum_preceding, with_window_measures
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize
from shutterkeep.warehouse import Warehouse

STORAGE_AREAS = ("mirror", "store", "stage")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def layout_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan the migration of files from the store to the mirror without overwriting any.

    A file is a ``conflict`` if its target exists with a different size, or if an earlier source
    path maps to the same target.
    """
    listing = Warehouse(spark, data_dir, out_dir).read("file_listing")
    store_files = materialize(
        with_canonical_path(get_listed_files(listing, STORE_ROOT)).select(
            "path", "size", F.col("proper_path").alias("target")
        )
    )
    mirror_files = get_listed_files(listing, MIRROR_ROOT).select(
        F.col("path").alias("target"), F.col("size").alias("target_size")
    )
    targets = store_files.groupBy("target").agg(F.min("path").alias("claimant"))
    action = (
        F.when(F.col("target").isNull(), "skip")
        .when(F.col("target_size") == F.col("size"), "already_there")
        .when(
            F.col("target_size").isNotNull() | (F.col("claimant") != F.col("path")),
            "conflict",
        )
        .otherwise("move")
    )
    return lookup_join(
        store_files, targets.join(mirror_files, "target", "left"), ["target"]
    ).select("path", "size", "target", action.alias("action"))


def mirror_tree_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute recursive file and byte totals per mirror directory, to size and split volumes."""
    files = get_listed_files(
        Warehouse(spark, data_dir, out_dir).read("file_listing"), MIRROR_ROOT
    )
    root_depth = MIRROR_ROOT.count("/")
    path_depth = F.length("path") - F.length(F.replace("path", F.lit("/")))
    ancestor = F.call_function(
        "substring_index", "path", F.lit("/"), F.col("depth") + root_depth
    )
    return (
        files.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), path_depth - root_depth))
        )
        .groupBy(F.concat(ancestor, F.lit("/")).alias("directory"), "depth")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.max("mtime").alias("newest_mtime"),
        )
    )


def plan_mirror_transfers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    part_bytes: int = 10**9,
) -> DataFrame:
    """Partition the mirror into path ranges of roughly equal size, for parallel copy or backup.

    Photo ids are clustered, so directory sizes are heavily skewed. Each file is assigned to a
    ``part`` by its starting byte offset: the cumulative size of the preceding files in path order.
    """
    files = get_listed_files(
        Warehouse(spark, data_dir, out_dir).read("file_listing"), MIRROR_ROOT
    )
    file_offsets = with_window_measures(
        files.drop("mtime"), [], ["path"], first_byte=sum_preceding("size")
    )
    return file_offsets.groupBy(
        floor_divide(F.col("first_byte"), part_bytes).alias("part")
    ).agg(
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
        F.count("*").alias("files"),
        F.sum("size").alias("bytes"),
    )


def approx_file_size_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate file size quantiles per storage area and extension, for capacity planning."""
    listing = Warehouse(spark, data_dir, out_dir).read("file_listing")
    area = F.regexp_extract("path", rf"\A/({'|'.join(STORAGE_AREAS)})/", 1)
    size_stats = (
        get_listed_files(listing.filter(area != ""))
        .groupBy(area.alias("area"), extension(base_name("path")).alias("extension"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.percentile_approx("size", list(QUANTILES.values())).alias("quantiles"),
        )
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return size_stats.withColumns(quantile_columns).drop("quantiles")
