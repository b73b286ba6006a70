"""Harvest progress tracking and completeness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true
from shutterkeep.functions.times import utc_day
from shutterkeep.operators.intervals import find_gaps
from shutterkeep.operators.ordering import (
    max_preceding,
    sum_preceding,
    with_window_measures,
)
from shutterkeep.operators.search import match_slices
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.tasks import (
    CALL_INTERVAL_MS,
    CALLS_PER_HOUR,
    HARVEST_START,
    HARVEST_STOP,
    initial_cursor,
    is_done,
    is_open,
    find_missing_pages,
    get_recorded_progress,
    with_task_status,
)
from shutterkeep.scratch import materialize
from shutterkeep.sources.search_pages import (
    explode_page_entries,
    parse_page_headers,
    parse_pages,
)
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.warehouse import Warehouse

_HOUR_MICROS = 3_600_000_000


def task_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    worker: str | None = None,
) -> DataFrame:
    """Derive each task's status and resume page from its cursor, optionally for one worker."""
    tasks = Warehouse(spark, data_dir, out_dir).read("search_tasks")
    if worker is not None:
        tasks = tasks.filter(F.col("worker") == worker)
    return with_task_status(tasks).select(
        "task_id", "kind", "worker", "status", "resume_page"
    )


def page_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute each task's progress from its recorded pages and validate the stored cursor."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    cursor = F.struct("page_total", "page_current")
    stored_cursors = warehouse.read("search_tasks").select(
        "task_id", cursor.alias("stored")
    )
    progress = get_recorded_progress(
        materialize(parse_page_headers(warehouse.read("search_pages")))
    )
    return (
        stored_cursors.join(progress, "task_id", "left")
        .fillna({"page_total": 0, "page_current": 1, "pages_recorded": 0})
        .select(
            "task_id",
            "page_total",
            F.col("page_current").alias("next_page"),
            "pages_recorded",
            (F.col("page_total") - F.col("pages_recorded")).alias("pages_missing"),
            (F.col("stored") == cursor).alias("cursor_agrees"),
        )
    )


def missing_page_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the ranges of result pages that must be refetched, such as skipped last pages."""
    pages = Warehouse(spark, data_dir, out_dir).read("search_pages")
    return find_missing_pages(materialize(parse_page_headers(pages)))


def reopen_incomplete_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reset the cursors of closed tasks with missing pages so the next search run fetches them.

    A done or abandoned task is reset to its first missing page. A task with no readable pages
    restarts from the beginning, unless it is done and had no results. Returns the reopened tasks
    with their previous ``status`` and new cursor.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tasks_table = warehouse.maintained("search_tasks")
    headers = materialize(parse_page_headers(warehouse.read("search_pages")))
    first_gaps = (
        find_missing_pages(headers)
        .groupBy("task_id", "page_total")
        .agg(F.min("first_page").alias("page_current"))
    )
    closed_tasks = with_task_status(tasks_table.read().filter(~is_open()))
    readable_task_ids = headers.filter("readable").select("task_id").distinct()
    expects_pages = (F.col("status") == "abandoned") | (F.col("page_total") > 0)
    to_restart = closed_tasks.filter(expects_pages).join(
        readable_task_ids, "task_id", "left_anti"
    )
    to_resume = closed_tasks.drop("page_total", "page_current").join(
        first_gaps, "task_id"
    )
    reopened = materialize(
        to_resume.unionByName(to_restart.withColumns(initial_cursor()))
    )
    tasks_table.upsert(reopened)
    return reopened.select("task_id", "status", "page_total", "page_current")


def slice_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: int = HARVEST_START,
    stop: int = HARVEST_STOP,
) -> DataFrame:
    """Find the upload time intervals in ``[start, stop)`` that no completed slice covers."""
    slices = filter_by_kind(
        Warehouse(spark, data_dir, out_dir).read("search_tasks"), "slice"
    )
    start_col = F.col("start_date")
    end_col = F.col("end_date")
    covered = slices.filter(
        is_done() & (start_col <= end_col) & (end_col >= start) & (start_col < stop)
    )
    outer_bounds = F.explode(F.lit([start - 1, stop]).cast("array<bigint>"))
    sentinels = spark.range(1, numPartitions=1).select(outer_bounds.alias("start_date"))
    intervals = covered.select(
        F.greatest(start_col, F.lit(start)).alias("start_date"), end_col
    ).union(sentinels.select(start_col, start_col))
    return find_gaps(intervals, [], "start_date", "end_date").withColumn(
        "seconds", F.col("gap_end") - F.col("gap_start") + 1
    )


def photos_missed_by_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the photos that a completed slice should have returned but did not.

    A completed slice is never searched again, so it misses photos that are published late.
    ``found_elsewhere`` indicates whether another search returned the photo.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    completed_slices = filter_by_kind(warehouse.read("search_tasks"), "slice").filter(
        is_done()
    )
    expected = (
        match_slices(warehouse.read("photos"), completed_slices)
        .groupBy("task_id", "photo_id")
        .agg(F.min("uploaded_at").alias("uploaded_at"))
    )
    entries = explode_page_entries(parse_pages(warehouse.read("search_pages")))
    actual = materialize(entries.select("task_id", "photo_id").distinct())
    missed = materialize(expected.join(actual, ["task_id", "photo_id"], "left_anti"))
    found_photo_ids = (
        actual.select("photo_id").distinct().withColumn("found", F.lit(True))
    )
    return lookup_join(missed, found_photo_ids, ["photo_id"]).select(
        "task_id",
        "photo_id",
        "uploaded_at",
        is_true(F.col("found")).alias("found_elsewhere"),
    )


def api_quota_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each worker's calls per UTC day against the API rate limit and hourly quota.

    ``too_fast`` counts calls made too soon after the previous one, and ``peak_hour`` is the maximum
    number of calls in any one-hour sliding window that ends on that day.
    """
    pages = Warehouse(spark, data_dir, out_dir).read("search_pages")
    calls = pages.select(
        "seq", "worker", F.unix_micros("fetched_at").alias("called")
    ).distinct()
    # Emit +1 at each call and -1 an hour later, so the sliding-window count is a running sum.
    deltas = F.stack(
        F.lit(2), "called", F.lit(1), F.col("called") + _HOUR_MICROS, F.lit(-1)
    )
    events = materialize(
        calls.select("worker", deltas.alias("at", "change"))
        .groupBy("worker", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("calls"),
        )
    )
    has_calls = F.col("calls") > 0
    running_counts = with_window_measures(
        events,
        ["worker"],
        ["at"],
        load_before=sum_preceding("change"),
        last_call=max_preceding(F.when(has_calls, F.col("at"))),
    )
    first_is_too_fast = is_true(
        F.col("at") - F.col("last_call") < CALL_INTERVAL_MS * 1000
    )
    return (
        running_counts.filter(has_calls)
        .groupBy(
            "worker", utc_day(F.timestamp_micros("at")).cast("string").alias("day")
        )
        .agg(
            F.sum("calls").alias("calls"),
            F.sum(F.col("calls") - 1 + first_is_too_fast.cast("int")).alias("too_fast"),
            F.max(F.col("load_before") + F.col("change")).alias("peak_hour"),
        )
        .withColumn("over_quota", F.col("peak_hour") > CALLS_PER_HOUR)
    )
