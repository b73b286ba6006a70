"""Jobs that store fetched images and maintain the download ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import evaluate_once, zero_if_null
from shutterkeep.functions.images import (
    PLACEHOLDER_MIN_PHOTOS,
    content_digest,
    image_format,
    is_whole_image,
)
from shutterkeep.functions.layout import MIRROR_ROOT, mirror_path
from shutterkeep.functions.urls import file_name, is_writable_name, name_number
from shutterkeep.operators.catalog import is_video
from shutterkeep.operators.downloads import (
    pending_photos,
    interrupted_downloads,
    store_blobs,
    unstarted_photos,
    with_latest_seq,
)
from shutterkeep.operators.keyed import upsert
from shutterkeep.operators.ordering import with_row_number
from shutterkeep.operators.payloads import write_payloads
from shutterkeep.operators.skew import lookup_join
from shutterkeep.plans.loading import read_attempts_with_size
from shutterkeep.scratch import materialize
from shutterkeep.sources.files import scan_files, with_md5
from shutterkeep.sources.stored import StoredTable
from shutterkeep.steps import run_concurrently
from shutterkeep.warehouse import Warehouse


def pending_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the photos that no downloader has started, with their queue position and URL."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return unstarted_photos(warehouse.read("photos"), warehouse.read("downloads"))


def resume_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    downloader: str | None = None
) -> DataFrame:
    """List interrupted downloads, optionally for one downloader.

    ``position`` ranks each downloader's rows, oldest first.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    interrupted = materialize(
        interrupted_downloads(
            warehouse.read("downloads"), warehouse.read("photos"), downloader
        )
    )
    return with_row_number(
        interrupted.drop("status"), ["downloader"], ["started", "photo_id"], "position"
    )


def ledger_download_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Complete pending and interrupted downloads using their latest fetch result.

    Payloads are written to the store under ``out_dir``, their paths to the catalog, and statuses to
    the ledger. The ledger is written last, so unfinished photos stay pending if the run fails.

    Returns the full ledger, with ``filepath`` set for the files written by this run.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return finish_pending_downloads(warehouse, warehouse.root)


def finish_pending_downloads(warehouse: Warehouse, root: str) -> DataFrame:
    """Complete downloads as described in ``ledger_download_run``, with the store under ``root``."""
    catalog = warehouse.maintained("photos")
    ledger = warehouse.maintained("downloads")
    attempts = warehouse.read("fetched_images")
    fetched_photos = with_latest_seq(
        pending_photos(catalog.read(), ledger.read()), attempts
    )
    results = finish_downloads(fetched_photos, attempts, catalog, ledger, root)
    return ledger.read().join(
        results.select("photo_id", "filepath"), "photo_id", "left"
    )


def finish_downloads(
    photos: DataFrame,
    attempts: DataFrame,
    catalog: StoredTable,
    ledger: StoredTable,
    root: str,
) -> DataFrame:
    """Run ``store_blobs`` and upsert its results into the catalog, then the ledger."""
    results = store_blobs(photos, attempts, root)
    written = results.filter(F.col("filepath").isNotNull()).select(
        "photo_id", "filepath"
    )
    catalog.upsert(
        lookup_join(catalog.read().drop("filepath"), written, ["photo_id"], "inner")
    )
    ledger.upsert(results)
    return results


def mirror_store_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fetched images to the mirror under ``out_dir``, by the photo id in their file name.

    Only the latest payload for each path is written. Attempts that cannot be stored go to the
    ``skipped_attempts`` report. Returns the updated mirror listing. The ``mirror_listing`` table
    also records each file's mtime and attempt, so later runs do not read or rewrite unchanged files.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    listing = warehouse.table(
        "mirror_listing",
        "path string, filename string, size bigint, mtime bigint, md5 string, seq bigint",
    )
    skip_reason = (
        F.when(F.col("size") == 0, "no_payload")
        .when(is_video(), "video")
        .when(name_number("name").isNull(), "no_photo_id")
        .when(~is_writable_name("name"), "name_too_long")
    )
    attempts = (
        read_attempts_with_size(warehouse)
        .withColumn("name", evaluate_once(file_name("original_url")))
        .withColumn("reason", skip_reason)
    )
    valid_by_name = attempts.filter(F.col("reason").isNull()).groupBy("name")
    latest_attempts = valid_by_name.agg(F.max("seq").alias("seq")).withColumn(
        "path", mirror_path("name")
    )
    tracked_files = listing.read()
    if warehouse.has_stored("mirror_listing"):
        on_disk = scan_files(spark, warehouse.root, MIRROR_ROOT)
        tracked_files = materialize(
            tracked_files.join(on_disk, ["path", "size", "mtime"], "left_semi")
        )
    to_write = latest_attempts.join(tracked_files, ["path", "seq"], "left_anti")
    write_results = write_payloads(
        to_write, warehouse.read("fetched_images"), warehouse.root
    )

    attempts_with_errors = attempts.join(
        write_results.select("seq", "error").dropna(), "seq", "left"
    )
    skip_reasons = attempts_with_errors.select(
        "seq", "original_url", F.coalesce("reason", "error").alias("reason")
    )
    _, files = run_concurrently(
        spark,
        lambda: warehouse.report(
            "skipped_attempts", skip_reasons.dropna(subset="reason")
        ),
        lambda: listing.replace(
            _scan_mirror_files(warehouse, tracked_files, write_results)
        ),
    )
    return files.drop("mtime", "seq")


def _scan_mirror_files(
    warehouse: Warehouse, tracked_files: DataFrame, write_results: DataFrame
) -> DataFrame:
    """List the mirror's files, computing MD5 only for those added or modified externally."""
    digest_columns = ["path", "md5", "seq"]
    written = write_results.filter(F.col("error").isNull())
    digests = upsert(tracked_files.select(*digest_columns), written, ["path"])
    files = scan_files(warehouse.spark, warehouse.root, MIRROR_ROOT)
    untracked_files = with_md5(files.join(digests, "path", "left_anti"), warehouse.root)
    return files.join(digests, "path").unionByName(
        untracked_files, allowMissingColumns=True
    )


def payload_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each fetch a ``verdict`` to detect error pages, truncated images and placeholders.

    ``sharers`` counts the photos with identical content. Payloads are read once and never shuffled.
    """
    attempts = Warehouse(spark, data_dir, out_dir).read("fetched_images")
    payload_metadata = materialize(
        attempts.select(
            "seq",
            "photo_id",
            F.length("content").cast("bigint").alias("size"),
            image_format("content").alias("format"),
            is_whole_image("content").alias("whole"),
            content_digest("content").alias("digest"),
        ).distinct()
    )
    photos_per_digest = payload_metadata.groupBy("digest").agg(
        F.count_distinct("photo_id").alias("sharers")
    )
    verdict = (
        F.when(F.col("digest").isNull(), "failed")
        .when(F.col("format").isNull(), "not_image")
        .when(~F.col("whole"), "truncated")
        .when(F.col("sharers") >= PLACEHOLDER_MIN_PHOTOS, "placeholder")
        .otherwise("ok")
    )
    return (
        lookup_join(payload_metadata, photos_per_digest, ["digest"])
        .withColumns({"sharers": zero_if_null("sharers"), "verdict": verdict})
        .select("seq", "photo_id", "size", "format", "sharers", "verdict")
    )
