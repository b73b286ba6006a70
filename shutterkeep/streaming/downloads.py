"""Streaming download jobs: dispatching work, recording results and alerting on errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.operators.batches import BATCH_SIZE, assign_batches
from shutterkeep.operators.catalog import drop_videos
from shutterkeep.operators.downloads import fetch_status
from shutterkeep.operators.keyed import key_ranges, last_per_key
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize
from shutterkeep.sources.batch_files import batch_folder, write_batch_files
from shutterkeep.sources.error_log import parse_error_events
from shutterkeep.sources.manifests import URLS_FILE
from shutterkeep.sources.tables import filter_by_kind, read_table, stream_table
from shutterkeep.streaming.runner import run_available_batches
from shutterkeep.warehouse import Warehouse


def stream_vend_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Dispatch newly queued photos as URL lists, skipping videos and not waiting for full batches.

    Rows that arrive after their batch was dispatched go into its next list: list 2 of a batch is
    ``2/urls.txt`` in the batch's directory. Returns the ``handed_out`` table, which is written
    after the lists so that a restart can use it to find the remaining work.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    dispatched_table = warehouse.table(
        "handed_out",
        "id bigint, batch_id bigint, position int, original_url string, list_no int",
    )

    def dispatch_batch(batch_df: DataFrame) -> None:
        min_id = batch_df.agg(F.min("id")).first()[0]
        if min_id is None:
            return
        dispatched = dispatched_table.read().filter(F.col("id") > min_id - BATCH_SIZE)
        batch_offsets = dispatched.groupBy("batch_id").agg(
            F.count("*").alias("rows"), F.max("list_no").alias("lists")
        )
        new_rows = materialize(
            assign_batches(batch_df.join(dispatched, "id", "left_anti"))
            .join(batch_offsets, "batch_id", "left")
            .withColumns(
                {
                    "position": F.col("position") + zero_if_null("rows"),
                    "list_no": zero_if_null("lists") + 1,
                }
            )
        )
        list_dir = F.concat_ws("/", batch_folder(), "list_no")
        write_batch_files(new_rows, warehouse.root, [URLS_FILE], list_dir)
        dispatched_table.append(new_rows)

    queue = stream_table(spark, data_dir, "photos", files_per_batch).select(
        "id", "original_url"
    )
    run_available_batches(warehouse, "vend_batches", drop_videos(queue), dispatch_batch)
    return dispatched_table.read()


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert fetch results, which may arrive out of order, into ``live_ledger`` and return it.

    A photo's latest attempt sets its status, even if it is a failure after a success. Attempts
    made before the photo's download started belong to an earlier run and are ignored.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    initial_downloads = read_table(spark, data_dir, "downloads")
    zero_attempts = F.lit(0).cast("bigint")
    ledger_table = warehouse.table(
        "live_ledger",
        initial_downloads.withColumn("attempts", zero_attempts),
        ["photo_id"],
    )
    attempts_table = warehouse.table(
        "seen_attempts",
        "seq bigint, photo_id bigint, downloader string, fetched_at timestamp, status int",
        cluster_by="photo_id",
    )

    def upsert_ledger(batch_df: DataFrame) -> None:
        affected_keys = (
            attempts_table.append(batch_df.distinct()).select("photo_id").distinct()
        )
        range_filter = key_ranges(affected_keys, "photo_id")
        downloads = initial_downloads.filter(range_filter).select("photo_id", "started")
        start_times = affected_keys.join(downloads, "photo_id", "left")
        attempts = lookup_join(
            attempts_table.read().filter(range_filter),
            start_times,
            ["photo_id"],
            "inner",
        ).distinct()
        ledger_table.upsert(_build_ledger_rows(attempts))

    fetch_stream = stream_table(spark, data_dir, "fetched_images", files_per_batch)
    results = fetch_stream.select(
        "seq", "photo_id", "downloader", "fetched_at", fetch_status().alias("status")
    )
    run_available_batches(warehouse, "ledger_upsert", results, upsert_ledger)
    return ledger_table.read()


def _build_ledger_rows(attempts: DataFrame) -> DataFrame:
    current = attempts.filter(
        F.col("started").isNull() | (F.col("fetched_at") >= F.col("started"))
    )
    latest = last_per_key(
        current,
        ["photo_id"],
        ["fetched_at", "seq"],
        attempts=F.count("*"),
        first_fetched=F.min("fetched_at"),
    )
    return latest.withColumn("started", F.coalesce("started", "first_fetched"))


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_failures: int = 3,
    lateness: str | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``error_alerts``: hosts with at least ``min_failures`` in a sliding 10-minute window.

    By default, late log lines are always counted. A ``lateness`` such as ``"1 day"`` sets a
    watermark, which bounds state by closing windows that far behind the latest event.
    ``state_partitions`` cannot change after the first run, so size it for the eventual log volume.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    alerts_table = warehouse.table(
        "error_alerts",
        "host string, window_start timestamp, failures bigint, last_at timestamp",
        ["host", "window_start"],
    )
    events = parse_error_events(
        filter_by_kind(
            stream_table(spark, data_dir, "log_lines", files_per_batch), "error"
        )
    )
    if lateness is not None:
        events = events.withWatermark("failed_at", lateness)
    updates = (
        events.groupBy("host", F.window("failed_at", "10 minutes", "5 minutes"))
        .agg(F.count("*").alias("failures"), F.max("failed_at").alias("last_at"))
        .filter(F.col("failures") >= min_failures)
        .withColumn("window_start", F.col("window.start"))
    )
    run_available_batches(
        warehouse,
        "error_alerts",
        updates,
        alerts_table.upsert,
        "update",
        state_partitions,
    )
    return alerts_table.read()
