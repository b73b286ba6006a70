"""Streaming harvest jobs: ingesting search pages, tracking task progress and counting photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ceil_divide
from shutterkeep.operators.catalog import (
    DETAIL_COLUMNS,
    filter_licensed,
    prepare_catalog_entries,
)
from shutterkeep.operators.keyed import first_per_key
from shutterkeep.operators.search import PAGE_SIZE
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.tasks import (
    HARVEST_START,
    SLICE_SECONDS,
    get_recorded_progress,
)
from shutterkeep.plans.loading import enqueue, get_queue_table
from shutterkeep.scratch import materialize
from shutterkeep.sources.search_pages import (
    ENTRY_ORDER,
    deduplicate_pages,
    explode_page_entries,
    parse_page_headers,
    parse_pages,
    filter_unreadable_pages,
)
from shutterkeep.sources.tables import SCHEMAS, stream_table
from shutterkeep.steps import run_concurrently
from shutterkeep.streaming.runner import (
    run_available_batches,
    deduplicate_within_partitions,
)
from shutterkeep.warehouse import Warehouse


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each new photo from incoming pages exactly once to ``ingested_photos`` and the queue.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against the stored tables,
    reading only the ID ranges it covers. Each table is checked independently, so a replay completes
    a batch that failed between the two writes. Unreadable pages are written to
    ``unreadable_pages``. To load the ``photos`` catalog instead, use ``stream_enqueue_pages``.

    Returns the ingested photos with their ``queue_id``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    unreadable_table = warehouse.table(
        "unreadable_pages", SCHEMAS["search_pages"], cluster_by="seq"
    )
    catalog_table = warehouse.table(
        "ingested_photos",
        "photo_id bigint, license int, original_url string, owner string, owner_name string, "
        "title string, accessed timestamp",
        cluster_by="photo_id",
    )

    def ingest_batch(batch_df: DataFrame) -> None:
        pages = materialize(batch_df)
        rejected = deduplicate_pages(filter_unreadable_pages(pages))
        entries = prepare_catalog_entries(explode_page_entries(pages))
        _, photos = run_concurrently(
            spark,
            lambda: unreadable_table.append(
                rejected.join(unreadable_table.near(pages), "seq", "left_anti")
            ),
            lambda: materialize(first_per_key(entries, ["photo_id"], ENTRY_ORDER)),
        )
        run_concurrently(
            spark,
            lambda: catalog_table.append(
                photos.join(catalog_table.near(photos), "photo_id", "left_anti")
            ),
            lambda: enqueue(warehouse, photos, ENTRY_ORDER, "search", few=True),
        )

    page_stream = stream_table(spark, data_dir, "search_pages", files_per_batch)
    run_available_batches(
        warehouse, "ingest_pages", parse_pages(page_stream), ingest_batch
    )
    queue = (
        get_queue_table(warehouse)
        .read()
        .select("photo_id", F.col("id").alias("queue_id"))
    )
    return queue.join(catalog_table.read(), "photo_id").select(
        "photo_id", "queue_id", *DETAIL_COLUMNS, "accessed"
    )


def stream_task_cursors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return ``task_cursors`` from pages that may arrive out of order.

    Each task has a cursor, a count of ``failures`` since its last readable page, and a ``complete``
    flag set once all its pages have arrived. Pages per task are unbounded, so they are tracked in
    the narrow ``seen_pages`` table, not a single state value. Only affected tasks are recomputed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    pages_table = warehouse.table(
        "seen_pages",
        "seq bigint, task_id bigint, readable boolean, page int, pages int",
        cluster_by="task_id",
    )
    cursors_table = warehouse.table(
        "task_cursors",
        "task_id bigint, page_total int, page_current int, failures bigint, complete boolean",
        ["task_id"],
    )

    def upsert_cursors(batch_df: DataFrame) -> None:
        affected_keys = (
            pages_table.append(batch_df.distinct()).select("task_id").distinct()
        )
        history = materialize(
            lookup_join(
                pages_table.near(affected_keys), affected_keys, ["task_id"], "left_semi"
            )
        )
        cursors_table.upsert(get_recorded_progress(history))

    page_stream = stream_table(spark, data_dir, "search_pages", files_per_batch)
    run_available_batches(
        warehouse, "task_cursors", parse_page_headers(page_stream), upsert_cursors
    )
    return cursors_table.read()


def stream_slice_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin: int = HARVEST_START,
    stride: int = SLICE_SECONDS,
    lateness: str | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``slice_counts``: distinct licensed photos and result pages per upload time slice.

    By default, late photos are always counted. A ``lateness`` such as ``"1 day"`` sets a watermark,
    which bounds state by closing slices that far behind the latest one. ``state_partitions`` cannot
    change after the first run, so size it for the table's eventual volume.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    counts_table = warehouse.table(
        "slice_counts",
        "start_date bigint, end_date bigint, photos bigint, pages bigint",
        ["start_date"],
    )
    uploaded_at = F.col("uploaded_at")
    photos = filter_licensed(stream_table(spark, data_dir, "photos", files_per_batch))
    start_date = (uploaded_at - (uploaded_at - origin) % stride).alias("start_date")
    sliced = deduplicate_within_partitions(
        photos.filter(uploaded_at >= origin).select(start_date, "photo_id")
    )
    slice_key = ["start_date"]
    if lateness is not None:
        closes_at = F.timestamp_seconds(F.col("start_date") + stride)
        sliced = sliced.withColumn("closes_at", closes_at).withWatermark(
            "closes_at", lateness
        )
        slice_key.append("closes_at")
    updates = (
        sliced.dropDuplicates()
        .groupBy(*slice_key)
        .agg(F.count("*").alias("photos"))
        .withColumn("end_date", F.col("start_date") + stride - 1)
        .withColumn("pages", ceil_divide(F.col("photos"), PAGE_SIZE))
    )
    run_available_batches(
        warehouse,
        "slice_counts",
        updates,
        counts_table.upsert,
        "update",
        state_partitions,
    )
    return counts_table.read()
