"""Jobs that archive catalog photos, one item per photo, with the attribution their licenses require."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.layout import join_path, numbered_path
from shutterkeep.functions.urls import file_name, is_writable_name
from shutterkeep.operators.attribution import (
    IMAGE_FOLDER,
    MANIFEST_COLUMNS,
    build_manifest,
    with_attribution,
)
from shutterkeep.operators.batches import assign_batches, batch_of
from shutterkeep.operators.catalog import (
    drop_videos,
    filter_licensed,
    is_video,
    rank_sources,
    unify_tables,
)
from shutterkeep.operators.items import (
    get_generated_manifest_rows,
    group_items,
    merged_metadata,
)
from shutterkeep.operators.payloads import write_payloads
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.uploads import (
    UploadOptions,
    check_manifest_files,
    get_pending_files,
    plan_requests,
    with_item_sizes,
)
from shutterkeep.plans.loading import read_attempts_with_size
from shutterkeep.scratch import materialize
from shutterkeep.sources.batch_files import write_batch_files
from shutterkeep.sources.files import scan_files
from shutterkeep.sources.journal import append_journal
from shutterkeep.sources.manifests import METADATA_FILE
from shutterkeep.warehouse import Warehouse

STAGE_ROOT = "/stage/"
# Single-photo items do not need derived formats, and all of their metadata comes from the manifest.
CLIENT_OPTIONS = UploadOptions(
    no_derive=True, skip_fileless=True, metadata_action="replace"
)


def archive_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the licensed photos that still need archiving, with their batch and manifest row.

    IDs are assigned before filtering out videos and already started downloads, so a photo's
    ``id`` and ``batch_id`` stay stable as the backlog shrinks.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    catalog = unify_tables(
        rank_sources(filter_licensed(warehouse.read("source_photos")))
    )
    pending_photos = drop_videos(catalog).join(
        warehouse.read("downloads"), "photo_id", "left_anti"
    )
    return build_manifest(pending_photos).select(
        "photo_id",
        "id",
        batch_of().alias("batch_id"),
        "item",
        "file",
        "title",
        "creator",
        "description",
        "date",
        "licenseurl",
        "original_url",
    )


def attribution_html(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    escape: bool = True
) -> DataFrame:
    """Build the page URLs, license URL and machine-readable attribution for each catalog row."""
    photos = Warehouse(spark, data_dir, out_dir).read("photos")
    return with_attribution(photos, escape).select(
        "id", "page_url", "short_url", "license_url", "attribution"
    )


def archive_client_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the fetched catalog photos, plan their upload requests and record them in the journal.

    Each batch's manifest and images are written to a folder under ``out_dir/stage``. The manifests
    are validated against the staged files, and the requests are written to ``client_requests``
    before being appended to the journal. Excluded rows go to the ``photos_left_out`` report.

    Returns this run's uploads. Files journalled by an earlier run are not staged or read again,
    unless a newer payload has been fetched for them.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    journal_table = warehouse.table(
        "client_journal", "seq bigint, folder string, line string"
    )
    processed_table = warehouse.table("client_payloads", "id bigint, seq bigint")
    successful_attempts = read_attempts_with_size(warehouse).filter(F.col("size") > 0)
    photos = materialize(
        _with_exclusion_reason(warehouse.read("photos"), successful_attempts)
    )
    eligible_photos = photos.filter(F.col("reason").isNull()).withColumn(
        "batch_id", batch_of()
    )
    pending_photos = eligible_photos.join(
        processed_table.read(), ["id", "seq"], "left_anti"
    )
    manifest = materialize(
        _build_batch_manifests(
            eligible_photos.join(pending_photos, "batch_id", "left_semi")
        )
    )
    write_batch_files(manifest, warehouse.root, [METADATA_FILE], F.col("folder"))
    manifest_with_paths = manifest.withColumn("path", join_path("folder", "file"))
    new_payloads = materialize(
        manifest_with_paths.select("id", "seq", "path").join(
            pending_photos, "id", "left_semi"
        )
    )
    write_results = write_payloads(
        new_payloads, warehouse.read("fetched_images"), warehouse.root
    )

    rows = get_generated_manifest_rows(manifest, MANIFEST_COLUMNS)
    files = materialize(
        check_manifest_files(rows, scan_files(spark, warehouse.root, STAGE_ROOT))
    )
    manifest_keys = manifest.select("folder", "row_no", "id", "batch_id")
    not_staged = manifest_keys.join(files.filter(~F.col("found")), ["folder", "row_no"])
    excluded_photos = (
        photos.select("id", "reason")
        .dropna()
        .union(not_staged.select("id", F.lit("not_staged")))
    )
    warehouse.report("photos_left_out", excluded_photos)

    items = group_items(rows).withColumn(
        "metadata", merged_metadata(CLIENT_OPTIONS.metadata_action)
    )
    pending_files = get_pending_files(files, journal_table.read())
    requests = plan_requests(
        with_item_sizes(items, files), pending_files, CLIENT_OPTIONS
    )
    published_requests = warehouse.publish("client_requests", requests)
    append_journal(journal_table, published_requests)
    processed_table.append(
        new_payloads.join(
            write_results.filter(F.col("error").isNull()), "path", "left_semi"
        )
    )
    return manifest_keys.join(published_requests, ["folder", "row_no"]).select(
        "id", "batch_id", "item", "target", "content_length", "derive"
    )


def _with_exclusion_reason(
    photos: DataFrame, successful_attempts: DataFrame
) -> DataFrame:
    latest_attempts = successful_attempts.groupBy("original_url").agg(
        F.max("seq").alias("seq")
    )
    exclusion_reason = (
        F.when(is_video(["original_url", "title", "owner", "owner_name"]), "video")
        .when(~is_writable_name(file_name("original_url")), "bad_file_name")
        .when(F.col("seq").isNull(), "not_fetched")
    )
    return lookup_join(photos, latest_attempts, ["original_url"]).withColumn(
        "reason", exclusion_reason
    )


def _build_batch_manifests(photos: DataFrame) -> DataFrame:
    """Build the manifest rows for each batch.

    Different URLs can share a filename, so each image gets its own folder to avoid collisions.
    """
    manifest = build_manifest(
        assign_batches(photos), image_folder=join_path(F.lit(IMAGE_FOLDER), "id")
    )
    return manifest.select(
        "id",
        "batch_id",
        F.concat(F.lit(STAGE_ROOT), numbered_path("batch_id")).alias("folder"),
        "position",
        F.col("position").alias("row_no"),
        "original_url",
        "seq",
        *MANIFEST_COLUMNS,
    )
