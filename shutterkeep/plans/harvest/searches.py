"""Expected search results, computed from the catalog without calling the API.

Results are sorted newest first and paginated at 500 photos per page, with ``position``, ``page``
and ``pages`` columns.
"""

from pyspark.sql import DataFrame, SparkSession

from shutterkeep.operators.catalog import filter_licensed
from shutterkeep.operators.containment import distinct_queries
from shutterkeep.operators.search import (
    match_prefixes,
    match_slices,
    match_terms,
    paginate_results,
)
from shutterkeep.operators.skew import skew_join
from shutterkeep.operators.tasks import build_license_prefix_grid
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.warehouse import Warehouse


def search_by_license(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Paginate the photos for each open license."""
    photos = Warehouse(spark, data_dir, out_dir).read("photos")
    return paginate_results(filter_licensed(photos), ["license"])


def search_by_prefix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Paginate the photos for each open license and case-insensitive two-letter title prefix."""
    photos = Warehouse(spark, data_dir, out_dir).read("photos")
    matches = match_prefixes(photos, build_license_prefix_grid(spark))
    return paginate_results(matches, ["shard_id", "characters", "license"]).select(
        "shard_id", "photo_id", "characters", "license", "position", "page", "pages"
    )


def search_by_slice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Paginate the licensed photos uploaded in each slice task's time range. Slices may overlap."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    slices = filter_by_kind(warehouse.read("search_tasks"), "slice")
    return paginate_results(match_slices(warehouse.read("photos"), slices), ["task_id"])


def search_by_term(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each term task, paginate the licensed photos whose title contains all of its words.

    Tasks with the same words are deduplicated into one query and share its results.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    queries, tasks = distinct_queries(
        filter_by_kind(warehouse.read("search_tasks"), "term")
    )
    results = paginate_results(
        match_terms(warehouse.read("photos"), queries), ["query_id"]
    )
    return skew_join(results, tasks, ["query_id"]).select(
        "task_id", "photo_id", "position", "page", "pages"
    )
