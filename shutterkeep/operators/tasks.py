"""Build the parameter grids that seed search tasks, and track the tasks' pagination cursors.

A cursor consists of ``page_total`` and ``page_current``, the next page to fetch. Pages are 1-based.
"""

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.functions.licenses import OPEN_LICENSES
from shutterkeep.operators.intervals import find_gaps
from shutterkeep.operators.keyed import first_per_key
from shutterkeep.operators.skew import lookup_join

# The key columns that identify a search, by task type.
SEARCH_PARAMETERS = {
    "prefix": ["characters", "license"],
    "slice": ["start_date", "end_date"],
    "term": ["query"],
}
CURSOR_COLUMNS = ("worker", "page_total", "page_current")
# Upload time range to harvest, in epoch seconds. Starts at the end of the dump; stop is exclusive.
HARVEST_START = 1_398_683_777
HARVEST_STOP = 1_455_408_000
SLICE_SECONDS = 600
# The service's per-worker rate limit, and the delay between calls needed to stay within it.
CALLS_PER_HOUR = 3600
CALL_INTERVAL_MS = 1001


def initial_cursor() -> dict[str, Column]:
    """Return the cursor columns for an unclaimed task."""
    return {
        "worker": F.lit(None).cast("string"),
        "page_total": F.lit(0),
        "page_current": F.lit(1),
    }


def build_license_prefix_grid(
    spark: SparkSession,
    licenses: Sequence[int] = OPEN_LICENSES,
    alphabet: str = ascii_lowercase,
) -> DataFrame:
    """Build one search per two-letter title prefix and license, numbered by prefix then license."""
    prefixes = ",".join(first + second for first in alphabet for second in alphabet)
    prefix_index = (F.col("id") / len(licenses)).cast("int")
    license_index = (F.col("id") % len(licenses)).cast("int")
    return spark.range(len(alphabet) ** 2 * len(licenses), numPartitions=1).select(
        (F.col("id") + 1).alias("shard_id"),
        F.get(F.split(F.lit(prefixes), ","), prefix_index).alias("characters"),
        F.get(F.lit(list(licenses)), license_index).alias("license"),
    )


def build_time_slices(
    spark: SparkSession,
    start: int = HARVEST_START,
    stop: int = HARVEST_STOP,
    stride: int = SLICE_SECONDS,
) -> DataFrame:
    """Build upload time slices with inclusive bounds. The last slice may extend past ``stop``."""
    start_date = F.col("id") * stride + start
    return spark.range(len(range(start, stop, stride))).select(
        (F.col("id") + 1).alias("time_slice_id"),
        start_date.alias("start_date"),
        (start_date + stride - 1).alias("end_date"),
    )


def restore_cursors(
    seeded: DataFrame, tasks: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Restore each search's cursor from its oldest existing task, if any, and clear ``is_new``."""
    cursor = F.struct(*CURSOR_COLUMNS, F.lit(False).alias("is_new")).alias("_task")
    oldest_tasks = first_per_key(
        tasks.select(*search_keys, "task_id", cursor), search_keys, ["task_id"]
    )
    restored_columns = {
        name: F.when(F.col("_task").isNull(), F.col(name)).otherwise(
            F.col("_task")[name]
        )
        for name in (*CURSOR_COLUMNS, "is_new")
    }
    return (
        seeded.join(oldest_tasks, list(search_keys), "left")
        .withColumns(restored_columns)
        .select(seeded.columns)
    )


def page_after_last() -> Column:
    """Return a finished task's cursor position. Even a search with no results takes one call."""
    return F.greatest(F.col("page_total").cast("bigint"), F.lit(1)) + 1


def is_done() -> Column:
    """Return whether the task is claimed and its cursor is exactly one past the last page."""
    return F.col("worker").isNotNull() & (F.col("page_current") == page_after_last())


def _status() -> Column:
    """Derive the task status. Workers abandon a task by moving its cursor far past the total."""
    total = F.col("page_total")
    current = F.col("page_current")
    return (
        F.when(F.col("worker").isNull(), "unclaimed")
        .when((total == 0) & (current == 1), "claimed")
        .when(current <= total, "unfinished")
        .when(current <= page_after_last(), "done")
        .otherwise("abandoned")
    )


def is_open() -> Column:
    """Return whether a task still has pages to fetch."""
    return ~_status().isin("done", "abandoned")


def with_task_status(tasks: DataFrame) -> DataFrame:
    """Add ``status``, and ``resume_page`` for claimed tasks that have pages remaining."""
    resume_page = F.when(
        F.col("status").isin("claimed", "unfinished"), F.col("page_current")
    )
    return tasks.withColumn("status", _status()).withColumn("resume_page", resume_page)


def get_recorded_cursors(headers: DataFrame) -> DataFrame:
    """Derive each task's cursor and ``last_seq`` from its latest readable page.

    Page totals change while a search runs, so the latest total is used rather than the maximum.
    """
    return (
        headers.filter("readable")
        .groupBy("task_id")
        .agg(
            F.max_by("pages", "seq").alias("page_total"),
            (F.max_by("page", "seq") + 1).alias("page_current"),
            F.max("seq").alias("last_seq"),
        )
    )


def advance_task_cursors(tasks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the tasks that have readable pages, with their cursors advanced."""
    updated = tasks.drop("page_total", "page_current").join(
        get_recorded_cursors(headers), "task_id"
    )
    return updated.select(*tasks.columns)


def get_recorded_progress(headers: DataFrame) -> DataFrame:
    """Return each recorded task's cursor, ``pages_recorded``, ``failures`` and ``complete`` flag.

    Failures are the unreadable pages since the last readable one. ``headers`` is read three times.
    """
    valid_page = F.when(F.col("page").between(1, F.col("page_total")), F.col("page"))
    is_recent_failure = F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
    page_stats = (
        lookup_join(headers.distinct(), get_recorded_cursors(headers), ["task_id"])
        .groupBy("task_id", "page_total", "page_current", valid_page.alias("page"))
        .agg(F.count_if(is_recent_failure).alias("failures"))
    )
    task_stats = page_stats.groupBy("task_id", "page_total", "page_current").agg(
        F.count("page").alias("pages_recorded"), F.sum("failures").alias("failures")
    )
    is_complete = F.col("pages_recorded").eqNullSafe(F.col("page_total"))
    return task_stats.withColumn("complete", is_complete).fillna(
        {"page_total": 0, "page_current": 1}
    )


def find_missing_pages(headers: DataFrame) -> DataFrame:
    """Return each task's missing page ranges: ``first_page``, ``last_page`` and ``page_total``.

    Gaps are derived from the recorded pages, so the cost is independent of the page total.
    ``headers`` is read several times.
    """
    readable = headers.filter("readable")
    totals = get_recorded_cursors(readable).select("task_id", "page_total")
    recorded = lookup_join(
        readable.select("task_id", "page").distinct(), totals, ["task_id"], "inner"
    )
    sentinels = totals.withColumn(
        "page", F.explode(F.array(F.lit(0), F.col("page_total") + 1))
    )
    pages = recorded.filter(F.col("page") <= F.col("page_total")).unionByName(sentinels)
    intervals = pages.withColumn("through", F.col("page"))
    return find_gaps(intervals, ["task_id", "page_total"], "page", "through").select(
        "task_id",
        F.col("gap_start").alias("first_page"),
        F.col("gap_end").alias("last_page"),
        "page_total",
    )


def with_counts(tasks: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Left join per-task counts to the tasks, filling missing counts with 0."""
    for count_df in count_dfs:
        filled_counts = {
            name: zero_if_null(name) for name in count_df.columns if name != "task_id"
        }
        tasks = tasks.join(count_df, "task_id", "left").withColumns(filled_counts)
    return tasks
