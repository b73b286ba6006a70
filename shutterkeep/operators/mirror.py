"""Reconcile the catalog with a listing of the file servers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import evaluate_once
from shutterkeep.functions.layout import (
    Layout,
    sharded_directory,
    join_path,
    mirror_path,
)
from shutterkeep.functions.urls import base_name, file_name, name_number, original_form
from shutterkeep.operators.skew import lookup_join


def get_listed_files(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Return the files whose path starts with ``prefix``, dropping duplicate listing entries."""
    files = listing.filter(F.col("path").startswith(prefix))
    return files.select("path", "size", "mtime").distinct()


def with_canonical_path(files: DataFrame) -> DataFrame:
    """Add ``photo_id``, parsed from the file name, and the canonical mirror ``proper_path``."""
    name = base_name("path")
    return files.withColumns(
        {"photo_id": name_number(name), "proper_path": mirror_path(name)}
    )


def with_url_parts(photos: DataFrame) -> DataFrame:
    """Add the URL's ``filename`` and ``url_photo_id``, the id at the start of that name."""
    with_filename = photos.withColumn("filename", file_name("original_url"))
    return with_filename.withColumn("url_photo_id", name_number("filename"))


def build_fetch_plan(
    photos: DataFrame, root: str, layout: Layout = Layout.MIN_10
) -> DataFrame:
    """Add each photo's download ``directory`` under ``root`` and its ``target`` path."""
    with_directory = photos.withColumn(
        "directory", sharded_directory("photo_id", root, layout)
    )
    return with_directory.withColumn(
        "target", join_path("directory", file_name("original_url"))
    )


def with_mirror_state(photos: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``expected_path`` of each original photo, and that file's ``size`` and ``state``."""
    expected = photos.withColumn(
        "_name", evaluate_once(original_form(file_name("original_url")))
    )
    expected = expected.withColumn("path", mirror_path("_name")).drop("_name")
    state = (
        F.when(F.col("path").isNull(), "no_path")
        .when(F.col("size").isNull(), "missing")
        .when(F.col("size") == 0, "empty")
        .otherwise("present")
    )
    joined = lookup_join(expected, files.select("path", "size"), ["path"])
    return joined.withColumn("state", state).withColumnRenamed("path", "expected_path")
