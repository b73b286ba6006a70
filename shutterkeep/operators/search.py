"""Run the photo service's prefix, time slice and term searches in batch against a catalog."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ceil_divide
from shutterkeep.functions.text import distinct_words
from shutterkeep.operators.catalog import filter_licensed
from shutterkeep.operators.containment import join_contained
from shutterkeep.operators.intervals import join_intervals
from shutterkeep.operators.ordering import (
    group_size,
    count_preceding,
    with_window_measures,
)
from shutterkeep.scratch import materialize

PAGE_SIZE = 500
# Equal titles are grouped within ranges of this many unique ids, which bounds each photo array.
IDS_PER_RUN = 100_000


def match_prefixes(catalog: DataFrame, grid: DataFrame) -> DataFrame:
    """Join photos to the search grid on license and two-letter title prefix.

    The grid is generated from an alphabet rather than from data, so it is safe to broadcast.
    """
    prefix = F.translate(F.substring("title", 1, 2), ascii_uppercase, ascii_lowercase)
    photos = catalog.select("photo_id", "license", prefix.alias("characters"))
    return photos.join(F.broadcast(grid), ["characters", "license"])


def match_slices(catalog: DataFrame, slices: DataFrame) -> DataFrame:
    """Return ``task_id``, ``photo_id`` and ``uploaded_at`` of the licensed photos in each slice."""
    photos = filter_licensed(catalog).select("photo_id", "uploaded_at", "id")
    bounds = slices.select("task_id", "start_date", "end_date")
    hits = join_intervals(photos, "uploaded_at", bounds, "start_date", "end_date")
    return hits.select("task_id", "photo_id", "uploaded_at")


def match_terms(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``query_id`` and ``photo_id`` of licensed photos whose title has every query word.

    Titles with the same words are matched once per id range, and their photos share the result.
    """
    titles = (
        filter_licensed(catalog)
        .groupBy(
            distinct_words("title").alias("words"), F.floor(F.col("id") / IDS_PER_RUN)
        )
        .agg(F.min("id").alias("text_id"), F.collect_set("photo_id").alias("photos"))
    )
    matches = join_contained(
        materialize(titles.select("text_id", "photos", "words")), queries
    )
    return matches.select("query_id", F.explode("photos").alias("photo_id"))


def paginate_results(
    hits: DataFrame, search_keys: Sequence[str], per_page: int = PAGE_SIZE
) -> DataFrame:
    """Rank each search's distinct photos newest first into ``position``, ``page`` and ``pages``."""
    photos = materialize(hits.select(*search_keys, "photo_id").distinct())
    ranked = with_window_measures(
        photos,
        search_keys,
        [F.desc("photo_id")],
        _before=count_preceding(),
        _hits=group_size(),
    )
    position = F.col("_before") + 1
    return ranked.select(
        *search_keys,
        "photo_id",
        position.alias("position"),
        ceil_divide(position, per_page).alias("page"),
        ceil_divide(F.col("_hits"), per_page).alias("pages"),
    )
