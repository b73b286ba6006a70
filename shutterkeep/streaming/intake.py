"""Streaming ingestion of search pages into the catalog, and the end-to-end manifest pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.attribution import build_manifest
from shutterkeep.operators.batches import assign_batches, batch_of
from shutterkeep.operators.catalog import DETAIL_COLUMNS
from shutterkeep.operators.downloads import DONE
from shutterkeep.plans.catalog.intake import (
    add_to_catalog,
    read_catalog_with_origins,
    get_dump_candidates,
    get_page_candidates,
    unusable_lines,
    unusable_results,
)
from shutterkeep.plans.mirror.storing import finish_pending_downloads
from shutterkeep.scratch import materialize
from shutterkeep.sources.batch_files import write_batch_files
from shutterkeep.sources.dump import parse_dump
from shutterkeep.sources.manifests import METADATA_FILE
from shutterkeep.sources.search_pages import parse_pages
from shutterkeep.sources.tables import stream_table
from shutterkeep.sources.text_files import read_lines
from shutterkeep.streaming.runner import run_available_batches
from shutterkeep.warehouse import Warehouse


def stream_enqueue_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new photos from incoming pages to ``photos``, the table that all download jobs read.

    Rejected pages and entries are written to the ``unusable_results`` report. Returns the full
    catalog with the ``origin`` of each row.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def ingest_batch(batch_df: DataFrame) -> None:
        pages = materialize(batch_df)
        warehouse.report("unusable_results", unusable_results(pages))
        add_to_catalog(warehouse, get_page_candidates(pages))

    page_stream = stream_table(spark, data_dir, "search_pages", files_per_batch)
    run_available_batches(
        warehouse, "enqueue_pages", parse_pages(page_stream), ingest_batch
    )
    return read_catalog_with_origins(warehouse)


def sources_to_manifests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dump_dir: str,
    line_end: str = "\n",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build the catalog, ledger and manifests from the dump files and streamed search pages.

    The catalog and ledger start empty and are stored separately to avoid shadowing existing ones;
    other jobs can access them by using ``out_dir/cold_start`` as their output directory. Fetched
    payloads are written to the store, and each batch's stored photos to a manifest under
    ``manifests``. Photos with no fetch attempt stay pending. Every stage reads from the stored
    catalog and is idempotent, so an interrupted run can simply be restarted. Rejected dump lines
    are written to the ``unusable_lines`` report.

    Returns the catalog with each photo's ``status`` and, if stored, its batch, item and file.
    """
    root = Warehouse(spark, data_dir, out_dir).root
    warehouse = Warehouse(spark, data_dir, f"{root}/cold_start")
    for name in ("photos", "downloads"):
        if not warehouse.has_stored(name):
            warehouse.maintained(name).replace(warehouse.given(name).limit(0))
    lines = parse_dump(read_lines(spark, dump_dir, line_end))
    required_cols = [
        "file",
        "line_no",
        "well_formed",
        "photo_id",
        *DETAIL_COLUMNS,
        "uploaded_at",
    ]
    lines = materialize(lines.select(*required_cols))
    lines_with_location = lines.withColumn(
        "line_no", F.struct("file", "line_no.split", "line_no.at")
    )
    warehouse.report("unusable_lines", unusable_lines(lines_with_location))
    add_to_catalog(warehouse, get_dump_candidates(lines, F.col("line_no")))
    stream_enqueue_pages(
        spark, data_dir, warehouse.root, files_per_batch=files_per_batch
    )
    finish_pending_downloads(warehouse, root)

    statuses = warehouse.read("downloads").select("photo_id", "status")
    is_stored = F.col("status") == DONE
    # Manifests don't include the origin, so that join is only done for the returned result.
    items = _with_manifest_columns(
        warehouse.read("photos").join(statuses.filter(is_stored), "photo_id")
    )
    write_batch_files(assign_batches(items), f"{root}/manifests", [METADATA_FILE])
    photos = _with_manifest_columns(
        read_catalog_with_origins(warehouse).join(statuses, "photo_id", "left")
    )
    metadata_cols = [
        "id",
        "photo_id",
        "origin",
        "original_url",
        "creator",
        "title",
        "licenseurl",
    ]
    location_cols = (
        F.when(is_stored, F.col(name)).alias(name)
        for name in ("batch_id", "item", "file")
    )
    return photos.select(*metadata_cols, "status", *location_cols)


def _with_manifest_columns(photos: DataFrame) -> DataFrame:
    """Add ``batch_id`` and the manifest columns, with ``file`` set to the path in the store."""
    return build_manifest(photos).withColumns(
        {"file": F.col("filepath"), "batch_id": batch_of()}
    )
