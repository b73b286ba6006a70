"""Streaming job that tracks upload progress from the upload journals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.items import ITEM_KEY
from shutterkeep.operators.keyed import key_ranges
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.uploads import flag_unchanged
from shutterkeep.plans.archive.manifests import (
    resolve_manifest_files,
    read_manifest_file_refs,
)
from shutterkeep.scratch import materialize
from shutterkeep.sources.tables import filter_by_kind, stream_table
from shutterkeep.streaming.runner import run_available_batches
from shutterkeep.warehouse import Warehouse


def stream_upload_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``upload_progress``: uploaded, pending and missing files and pending bytes per item.

    Journal lines may arrive out of order, and a later line can make a file pending again. Each run
    reads the manifests and file listing once; each batch recomputes only the folders it affects.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    folder_key = F.hash("folder").cast("bigint")
    manifest_files = resolve_manifest_files(
        warehouse, read_manifest_file_refs(warehouse)
    ).withColumn("folder_key", folder_key)
    files = materialize(manifest_files.sortWithinPartitions("folder_key"))
    journal_table = warehouse.table(
        "seen_journal_lines",
        "seq bigint, folder string, line string, folder_key bigint",
        cluster_by="folder_key",
    )
    initial_progress = _aggregate_upload_progress(files, journal_table.read())
    progress_table = warehouse.table("upload_progress", initial_progress, ITEM_KEY)
    progress_table.replace(initial_progress)

    def upsert_progress(batch_df: DataFrame) -> None:
        affected_keys = journal_table.append(batch_df).select("folder_key").distinct()
        range_filter = key_ranges(affected_keys, "folder_key")
        affected_files = lookup_join(
            files.filter(range_filter), affected_keys, ["folder_key"], "left_semi"
        )
        progress_table.upsert(
            _aggregate_upload_progress(
                affected_files, journal_table.read().filter(range_filter)
            )
        )

    lines = filter_by_kind(
        stream_table(spark, data_dir, "log_lines", files_per_batch), "journal"
    )
    run_available_batches(
        warehouse,
        "upload_progress",
        lines.withColumn("folder_key", folder_key),
        upsert_progress,
    )
    return progress_table.read()


def _aggregate_upload_progress(files: DataFrame, journal_lines: DataFrame) -> DataFrame:
    is_pending = F.col("found") & ~F.col("unchanged")
    return (
        flag_unchanged(files, journal_lines)
        .groupBy(*ITEM_KEY)
        .agg(
            F.count_if("unchanged").alias("uploaded_files"),
            F.count_if(is_pending).alias("due_files"),
            F.count_if(~F.col("found")).alias("missing_files"),
            F.sum(F.when(is_pending, F.col("size")).otherwise(0)).alias("due_bytes"),
            F.bool_and("unchanged").alias("complete"),
        )
    )
