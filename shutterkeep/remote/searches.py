"""Run the open search tasks against the photo service."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true
from shutterkeep.functions.encoding import percent_encode
from shutterkeep.functions.licenses import OPEN_LICENSES
from shutterkeep.operators.keyed import get_max_value
from shutterkeep.operators.ordering import assign_ids
from shutterkeep.operators.search import PAGE_SIZE
from shutterkeep.operators.tasks import CALL_INTERVAL_MS, is_open, page_after_last
from shutterkeep.remote.client import Client, Request
from shutterkeep.scratch import materialize, scratch_scope
from shutterkeep.shipping import map_rows, register_pickle_by_value
from shutterkeep.sources.search_pages import parse_page_headers
from shutterkeep.sources.tables import SCHEMAS
from shutterkeep.warehouse import Warehouse

register_pickle_by_value(__name__)

SEARCH_CLIENT = Client(attempts=10, retry_pause=60)
# Extra result fields needed to download and attribute each photo.
EXTRAS = "license,url_o,owner_name"
# An abandoned task's cursor is set this many pages past its page total.
ABANDON_PAGE_OFFSET = 101
# Maximum pages to fetch for a task before rechecking its page total, which can shrink.
MAX_PAGES_AHEAD = 100


def run_remote_searches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    endpoint: str,
    api_keys: Mapping[str, str],
    client: Client = SEARCH_CLIENT,
    interval: float = CALL_INTERVAL_MS / 1000,
    calls_per_save: int = 3600,
) -> DataFrame:
    """Fetch and record every outstanding page of every open task.

    ``api_keys`` maps worker names to keys. The quota is per key, so each worker is one Spark task
    limited to one call every ``interval`` seconds, regardless of ``client``; speculative execution
    must be disabled. Work is distributed by page, not by search. Pages and cursors are saved about
    every ``calls_per_save`` calls per worker, which bounds the work an interrupted run can lose.

    A task is abandoned if one of its pages keeps failing. A task with missing parameters would
    search the whole service, so it is skipped and written to the ``unsearchable_tasks`` report.

    Returns all tasks with their final cursors.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tasks = warehouse.maintained("search_tasks")
    pages = warehouse.maintained("search_pages")
    warehouse.report(
        "unsearchable_tasks",
        warehouse.read("search_tasks").filter(is_open() & ~_is_searchable()),
    )
    throttled_client = replace(client, interval=max(interval, client.interval))
    batch_size = calls_per_save * len(api_keys)
    while not (
        open_tasks := tasks.read().filter(is_open() & _is_searchable())
    ).isEmpty():
        first_seq = get_max_value(pages.read(), "seq") + 1
        with scratch_scope():
            call_plan = _plan_next_calls(
                open_tasks, endpoint, first_seq, min(MAX_PAGES_AHEAD, batch_size)
            )
            for start in range(first_seq, first_seq + call_plan.count(), batch_size):
                calls = _get_task_calls_in_range(
                    call_plan, start, start + batch_size - 1
                )
                fetched_pages = pages.append(
                    _call_service(calls, api_keys, throttled_client)
                )
                tasks.upsert(_advance_cursors(calls, fetched_pages))
    return tasks.read()


def _is_searchable() -> Column:
    kind = F.col("kind")
    return is_true(
        F.when(kind == "term", F.col("query").rlike(r"\S"))
        .when(kind == "slice", F.col("start_date") <= F.col("end_date"))
        .when(
            kind == "prefix", F.col("license").isNotNull() & (F.col("characters") != "")
        )
    )


def build_search_url(endpoint: str) -> Column:
    """Build the request URL for a task's ``page``, omitting the API key and null parameters."""
    parameters = {
        "text": F.coalesce("query", "characters"),
        "license": F.coalesce(
            F.col("license").cast("string"), F.lit(",".join(map(str, OPEN_LICENSES)))
        ),
        "min_upload_date": F.col("start_date"),
        "max_upload_date": F.col("end_date"),
        "page": F.col("page"),
        "per_page": F.lit(PAGE_SIZE),
        "extras": F.lit(EXTRAS),
    }
    pairs = [
        F.concat(F.lit(f"{name}="), percent_encode(value.cast("string")))
        for name, value in parameters.items()
    ]
    return F.concat(
        F.lit(endpoint + ("&" if "?" in endpoint else "?")), F.concat_ws("&", *pairs)
    )


def _plan_next_calls(
    tasks: DataFrame, endpoint: str, first_seq: int, max_pages: int
) -> DataFrame:
    """Materialize one numbered call per upcoming page, each with its ``task`` as a struct."""
    remaining = F.greatest(F.col("page_total") - F.col("page_current"), F.lit(0))
    page_offset = F.explode(
        F.sequence(F.lit(0), F.least(remaining, F.lit(max_pages - 1)))
    )
    pages = tasks.select(
        "*", F.struct(*tasks.columns).alias("task"), page_offset.alias("ahead")
    )
    calls = pages.withColumn("page", F.col("page_current") + F.col("ahead")).select(
        "task_id", "task", "ahead", "page", build_search_url(endpoint).alias("url")
    )
    return assign_ids(calls, ["task_id", "ahead"], "seq", first_seq).transform(
        materialize
    )


def _get_task_calls_in_range(call_plan: DataFrame, low: int, high: int) -> DataFrame:
    """Return all calls of the tasks whose first ``seq`` is in range, using predicate pushdown."""
    candidates = call_plan.filter(F.col("seq").between(low, high + MAX_PAGES_AHEAD))
    return candidates.filter((F.col("seq") - F.col("ahead")).between(low, high))


def _call_service(
    calls: DataFrame, api_keys: Mapping[str, str], client: Client
) -> DataFrame:
    workers = list(api_keys.items())

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            worker, api_key = workers[row["seq"] % len(workers)]
            response = client.call(
                Request("GET", f"{row['url']}&api_key={quote(api_key)}"), _has_results
            )
            body = response.body.decode(errors="replace") or None
            yield {
                **row,
                "worker": worker,
                "fetched_at": datetime.now(timezone.utc),
                "body": body,
            }

    partition_id = (F.col("seq") % len(workers)).cast("int")
    partitioned = calls.select("seq", "task_id", "url").repartitionById(
        len(workers), partition_id
    )
    return map_rows(
        partitioned.sortWithinPartitions("seq"),
        fetch_partition,
        SCHEMAS["search_pages"],
        batch_rows=100,
    )


def _has_results(body: bytes) -> bool:
    """Validate the body, since the service also reports transient errors in 2xx responses."""
    try:
        return "photos" in json.loads(body)
    except (ValueError, TypeError):
        return False


def _advance_cursors(calls: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Return the tasks in ``calls`` with their cursors advanced past the fetched pages."""
    page_headers = parse_page_headers(fetched_pages).select(
        "seq", "worker", "readable", "pages"
    )
    outcomes = (
        calls.join(page_headers, "seq")
        .groupBy("task_id")
        .agg(
            F.min_by("worker", "seq").alias("first_worker"),
            F.max_by("pages", F.when(F.col("readable"), F.col("seq"))).alias(
                "reported_total"
            ),
            F.max("page").alias("last_page"),
            F.bool_and("readable").alias("all_read"),
        )
    )
    cursor = F.when(
        F.col("all_read"), F.least(F.col("last_page") + 1, page_after_last())
    )
    return (
        calls.filter(F.col("ahead") == 0)
        .select("task.*")
        .join(outcomes, "task_id")
        .withColumn("worker", F.coalesce("worker", "first_worker"))
        .withColumn("page_total", F.coalesce("reported_total", "page_total"))
        .withColumn(
            "page_current", cursor.otherwise(F.col("page_total") + ABANDON_PAGE_OFFSET)
        )
    )
