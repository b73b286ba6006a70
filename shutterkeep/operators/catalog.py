"""Transformations that clean harvested rows and merge them into a single catalog."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true
from shutterkeep.functions.licenses import OPEN_LICENSES, is_licensed
from shutterkeep.functions.text import to_number
from shutterkeep.functions.urls import mentions_video
from shutterkeep.operators.keyed import first_per_key
from shutterkeep.operators.ordering import assign_ids

# Harvest source tables in priority order, most trusted first.
SOURCES = ("by_date", "by_date_1", "date_slice", "queries")
# Columns required to download a photo and attribute it to its owner.
DETAIL_COLUMNS = ("license", "original_url", "owner", "owner_name", "title")
# Maximum lengths of the catalog's string columns, in characters.
COLUMN_WIDTHS = {"original_url": 255, "owner": 14, "owner_name": 255, "title": 255}


def filter_licensed(
    photos: DataFrame, licenses: Sequence[int] = OPEN_LICENSES
) -> DataFrame:
    """Keep the photos whose license is in ``licenses``."""
    return photos.filter(F.col("license").isin(*licenses))


def is_downloadable() -> Column:
    """Return whether a photo has an original URL. Owners can disable downloads."""
    return F.col("original_url").isNotNull()


def is_complete() -> Column:
    """Return whether ``photo_id`` and all ``DETAIL_COLUMNS`` are non-null."""
    return reduce(
        and_, (F.col(name).isNotNull() for name in ("photo_id", *DETAIL_COLUMNS))
    )


def is_video(columns: Sequence[str] = ("original_url",)) -> Column:
    """Return whether any of ``columns`` identifies the row as a video."""
    return is_true(reduce(or_, map(mentions_video, columns)))


def drop_videos(
    photos: DataFrame, columns: Sequence[str] = ("original_url",)
) -> DataFrame:
    """Filter out videos."""
    return photos.filter(~is_video(columns))


def truncate_to_widths(photos: DataFrame) -> DataFrame:
    """Truncate string columns to the catalog's ``COLUMN_WIDTHS``."""
    return photos.withColumns(
        {name: F.substring(name, 1, width) for name, width in COLUMN_WIDTHS.items()}
    )


def prepare_catalog_entries(entries: DataFrame) -> DataFrame:
    """Keep the complete search results and truncate them to the catalog's column widths."""
    return truncate_to_widths(entries.filter(is_complete()))


def with_numeric_id(harvested: DataFrame) -> DataFrame:
    """Parse a string ``photo_id`` as a number, or null if invalid. Leading zeros are ignored."""
    return harvested.withColumn("photo_id", to_number("photo_id"))


def conform_photos(harvested: DataFrame, load_time: datetime) -> DataFrame:
    """Conform raw rows to the catalog's types and column widths.

    Adds the truncation flag ``was_cut`` and the validation result ``verdict``.
    """
    exceeds_width = reduce(
        or_, (F.length(name) > width for name, width in COLUMN_WIDTHS.items())
    )
    validation_result = (
        F.when(F.col("photo_id").isNull(), "bad_id")
        .when(~is_downloadable(), "no_url")
        .when(~is_complete(), "missing_value")
        .when(~is_licensed("license"), "unlicensed")
        .otherwise("ok")
    )
    derived_cols = {
        "accessed": F.coalesce("accessed", F.lit(load_time)),
        "was_cut": is_true(exceeds_width),
        "verdict": validation_result,
    }
    return truncate_to_widths(with_numeric_id(harvested).withColumns(derived_cols))


def rank_sources(harvested: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Keep the rows from ``sources``, parse their ids and add the source's 1-based ``priority``."""
    filtered = with_numeric_id(harvested).filter(F.col("source").isin(*sources))
    return filtered.withColumn(
        "priority", F.array_position(F.lit(list(sources)), F.col("source"))
    )


def unify_tables(ranked: DataFrame, dedupe: bool = True) -> DataFrame:
    """Assign new ids to the complete rows, ordered by source priority and then insertion order.

    If ``dedupe`` is true, only the first row for each photo is kept.
    """
    order_cols = ["priority", "row_id"]
    complete_rows = ranked.filter(is_complete())
    if dedupe:
        complete_rows = first_per_key(complete_rows, ["photo_id"], order_cols)
    return assign_ids(complete_rows, order_cols).drop(*order_cols)


def reconcile(candidates: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Merge candidates into one row per photo, taking each column's first non-null value.

    Candidates have ``photo_id``, ``source``, ``priority`` and ``row_id``, and any of ``columns``.
    Rows are ordered by ``priority`` and then ``row_id``.
    """
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), candidates
    )
    sort_key = F.struct("priority", "row_id")
    first_non_null = [
        F.min_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in columns
    ]
    return unioned.groupBy("photo_id").agg(
        *first_non_null,
        F.count("*").alias("candidates"),
        F.min_by("source", sort_key).alias("first_source"),
    )


def first_catalog_rows(photos: DataFrame, *columns: str) -> DataFrame:
    """Return ``photo_id``, ``id`` and ``columns`` from the first catalog row of each photo."""
    return first_per_key(
        photos.select("photo_id", "id", *columns), ["photo_id"], ["id"]
    )
