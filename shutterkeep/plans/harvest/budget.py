"""Jobs that maximize photo coverage within a limited budget of search API calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ceil_divide
from shutterkeep.operators.bisection import bisect_until_fit
from shutterkeep.operators.catalog import filter_licensed, prepare_catalog_entries
from shutterkeep.operators.containment import distinct_queries, join_contained
from shutterkeep.operators.cover import greedy_cover
from shutterkeep.operators.keyed import with_exists_flag
from shutterkeep.operators.search import PAGE_SIZE
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.tasks import HARVEST_START, HARVEST_STOP, with_counts
from shutterkeep.scratch import materialize
from shutterkeep.sources.search_pages import explode_page_entries, parse_pages
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.warehouse import Warehouse


def _get_task_discoveries(pages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task's valid photos, with the first page (``seq``) on which it found each."""
    task_photos = materialize(
        prepare_catalog_entries(explode_page_entries(parse_pages(pages)))
        .groupBy("task_id", "photo_id")
        .agg(F.min("seq").alias("seq"))
    )
    return lookup_join(task_photos, tasks, ["task_id"], "left_semi")


def task_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each search task's cost in API ``calls`` with the number of photos it returned.

    ``photos`` counts the photos returned, ``first_found`` those that this task found before any
    other, and ``new_photos`` the subset of ``first_found`` that is not in the catalog.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tasks = warehouse.read("search_tasks").select("task_id", "kind")
    pages = warehouse.read("search_pages")
    task_photos = _get_task_discoveries(pages, tasks)

    call_counts = pages.groupBy("task_id").agg(F.count_distinct("seq").alias("calls"))
    photo_counts = task_photos.groupBy("task_id").agg(F.count("*").alias("photos"))
    first_task_per_photo = task_photos.groupBy("photo_id").agg(
        F.min_by("task_id", "seq").alias("task_id")
    )
    first_found_counts = (
        with_exists_flag(
            first_task_per_photo, warehouse.read("photos"), ["photo_id"], "known"
        )
        .groupBy("task_id")
        .agg(
            F.count("*").alias("first_found"),
            F.count_if(~F.col("known")).alias("new_photos"),
        )
    )
    return with_counts(tasks, call_counts, photo_counts, first_found_counts).withColumn(
        "new_per_call", F.try_divide("new_photos", "calls")
    )


def term_cover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, picks: int = 20
) -> DataFrame:
    """Select up to ``picks`` term searches for a repeat harvest using greedy maximum coverage.

    Each ``pick`` is the search that adds the most ``new_photos`` to those ``covered`` so far.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    term_tasks = filter_by_kind(warehouse.read("search_tasks"), "term").select(
        "task_id", "query"
    )
    task_photos = _get_task_discoveries(warehouse.read("search_pages"), term_tasks)
    selected_tasks = greedy_cover(task_photos, "task_id", "photo_id", picks)
    return term_tasks.join(F.broadcast(selected_tasks), "task_id").select(
        "pick", "task_id", "query", F.col("gain").alias("new_photos"), "covered"
    )


def redundant_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find term searches that can be skipped because another search returns all their results.

    A search for a subset of a query's words matches everything the full query does. ``covered_by``
    is the broadest such search, or the oldest one with the ``same_words``.
    """
    term_tasks = filter_by_kind(
        Warehouse(spark, data_dir, out_dir).read("search_tasks"), "term"
    )
    queries, tasks = distinct_queries(term_tasks)
    texts = queries.withColumnRenamed("query_id", "text_id")
    subset_pairs = materialize(join_contained(texts, queries))
    word_counts = queries.select("query_id", F.size("words").alias("size"))
    broadest_queries = (
        lookup_join(subset_pairs, word_counts, ["query_id"], "inner")
        .groupBy("text_id")
        .agg(F.min_by("query_id", F.struct("size", "query_id")).alias("covered_by"))
        .withColumnRenamed("text_id", "query_id")
    )
    has_same_words = F.col("covered_by") == F.col("query_id")
    return (
        lookup_join(tasks, broadest_queries, ["query_id"], "inner")
        .filter(F.col("covered_by") != F.col("task_id"))
        .select("task_id", "covered_by", has_same_words.alias("same_words"))
    )


def adaptive_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: int = HARVEST_START,
    stop: int = HARVEST_STOP,
    per_page: int = PAGE_SIZE,
) -> DataFrame:
    """Split the upload time range into slices that each fit on one result page.

    Fixed-width slices waste most calls on nearly empty pages. Here a slice is bisected only while
    its catalog photo count exceeds the page size, so only a one-second slice can overflow a page.
    """
    photos = filter_licensed(Warehouse(spark, data_dir, out_dir).read("photos"))
    uploads = photos.select("photo_id", "uploaded_at").distinct()
    return bisect_until_fit(uploads, "uploaded_at", start, stop - 1, per_page).select(
        F.col("low").alias("start_date"),
        F.col("high").alias("end_date"),
        "depth",
        F.col("points").alias("photos"),
        ceil_divide(F.col("points"), per_page).alias("pages"),
    )
