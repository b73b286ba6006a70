"""Jobs that backfill the archive with mirrored files and up-to-date attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true, evaluate_once
from shutterkeep.functions.layout import (
    MIRROR_ROOT,
    join_path,
    mirror_directory,
    numbered_path,
)
from shutterkeep.functions.licenses import is_licensed
from shutterkeep.functions.urls import base_name
from shutterkeep.operators.attribution import (
    ARCHIVED_COLLECTION,
    COLLECTION,
    build_manifest,
    item_name,
)
from shutterkeep.operators.batches import batch_of
from shutterkeep.operators.catalog import DETAIL_COLUMNS, first_catalog_rows
from shutterkeep.operators.items import (
    MetadataAction,
    forward_fill_manifests,
    group_items,
    merged_metadata,
    explode_metadata,
    with_archive_state,
)
from shutterkeep.operators.keyed import last_per_key, with_exists_flag
from shutterkeep.operators.mirror import get_listed_files
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.uploads import (
    UploadOptions,
    check_manifest_files,
    flag_stored,
    build_metadata_requests,
    plan_requests,
    with_item_sizes,
)
from shutterkeep.plans.archive.uploads import read_archive_state
from shutterkeep.scratch import materialize
from shutterkeep.sources.archive_items import parse_archived_metadata
from shutterkeep.sources.batch_files import write_batch_files
from shutterkeep.sources.manifests import read_manifests
from shutterkeep.warehouse import Warehouse

# Single-photo items do not need derived formats.
_BACKFILL_OPTIONS = UploadOptions(no_derive=True, skip_fileless=True)
_ATTRIBUTION_FIELDS = ("title", "creator", "licenseurl", "description")


def archive_from_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    manifest_name: str = "backfill.csv",
) -> DataFrame:
    """Plan uploads for mirrored photos missing from the archive, without reading any image data.

    Writes one manifest per batch, named ``manifest_name``, to a new folder under ``backfill``. Its
    file cells contain mirror paths. The manifests are then read back to plan ``backfill_requests``.
    A photo reuses its existing item if it has one. Excluded mirror files are written to the
    ``mirror_files_left_out`` report.

    Returns the files to upload, with their ``target`` and attribution.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    photos = materialize(_get_photos_with_item(warehouse))
    filename = base_name("path")
    files = get_listed_files(warehouse.read("file_listing"), MIRROR_ROOT).withColumn(
        "filename", filename
    )
    files = files.withColumn(
        "photo_id",
        evaluate_once(F.substring_index(filename, "_", 1).try_cast("bigint")),
    )
    has_valid_path = (
        F.col("path") == join_path(mirror_directory("photo_id"), filename)
    ) & filename.startswith(F.concat("photo_id", F.lit("_")))
    exclusion_reason = (
        F.when(~is_true(has_valid_path), "misplaced")
        .when(F.col("size") <= 0, "empty")
        .when(filename.rlike(r"\.[0-9]+\z"), "repeated_download")
        .when(F.col("id").isNull(), "not_catalogued")
        .when(~is_licensed("license"), "unlicensed")
        .when(F.col("lookup_failed"), "lookup_failed")
        .when(F.col("stored"), "already_stored")
    )
    enriched_files = materialize(lookup_join(files, photos, ["photo_id"]))
    flagged_files = flag_stored(
        enriched_files, warehouse.read("archive_items")
    ).withColumn("reason", exclusion_reason)
    warehouse.report(
        "mirror_files_left_out", flagged_files.select("path", "reason").dropna()
    )

    eligible_files = flagged_files.filter(F.col("reason").isNull()).withColumn(
        "batch_id", batch_of()
    )
    manifest_columns = {
        "item": F.col("home"),
        "collection": F.substring_index("home", "-", 2),
        "file": F.col("path"),
        "position": F.row_number().over(
            Window.partitionBy("batch_id").orderBy("id", "path")
        ),
    }
    base_manifest = build_manifest(eligible_files.withColumnRenamed("item", "home"))
    manifest = materialize(base_manifest.withColumns(manifest_columns))
    root = warehouse.new_folder("backfill")
    folder = F.concat(F.lit("/"), numbered_path("batch_id"))
    write_batch_files(manifest, root, [manifest_name], folder)
    _plan_uploads(warehouse, read_manifests(spark, root, manifest_name), manifest)
    target = F.concat_ws("/", F.lit(""), "item", "filename").alias("target")
    return manifest.select(
        "path",
        "photo_id",
        "batch_id",
        "item",
        target,
        "size",
        "title",
        "creator",
        "licenseurl",
    )


def _get_photos_with_item(warehouse: Warehouse) -> DataFrame:
    """Return each photo's first catalog row, with its ``item`` and a ``lookup_failed`` flag."""
    photos = first_catalog_rows(warehouse.read("photos"), *DETAIL_COLUMNS, "accessed")
    candidate_items = F.explode(
        F.array(item_name(ARCHIVED_COLLECTION), item_name(COLLECTION))
    ).alias("item")
    archive_items = read_archive_state(
        warehouse, warehouse.read("photos").select(candidate_items)
    )
    item_states = materialize(parse_archived_metadata(archive_items).drop("archived"))
    items_in_use = item_states.filter(F.col("exists") | F.col("lookup_failed"))
    with_legacy_item = photos.withColumn("item", item_name(ARCHIVED_COLLECTION))
    item = F.when(F.col("in_use"), F.col("item")).otherwise(item_name(COLLECTION))
    resolved = with_exists_flag(
        with_legacy_item, items_in_use, ["item"], "in_use"
    ).withColumn("item", item)
    return with_exists_flag(
        resolved, item_states.filter("lookup_failed"), ["item"], "lookup_failed"
    )


def _plan_uploads(
    warehouse: Warehouse, manifests: DataFrame, file_listing: DataFrame
) -> None:
    rows = materialize(forward_fill_manifests(manifests))
    files = materialize(check_manifest_files(rows, file_listing))
    items = with_archive_state(group_items(rows), read_archive_state(warehouse, rows))
    merged = items.withColumn("metadata", merged_metadata(MetadataAction.UPDATE))
    requests = plan_requests(
        with_item_sizes(merged, files), files.filter("found"), _BACKFILL_OPTIONS
    )
    warehouse.publish("backfill_requests", requests)


def correct_archive_credits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: str = ARCHIVED_COLLECTION,
) -> DataFrame:
    """Write metadata-only updates to ``credit_requests`` for items with outdated attribution.

    Title, creator, license URL and description come from the latest catalog row. Empty values are
    ignored, and all other archived metadata is resent unchanged. Items whose lookup failed or
    whose photo is no longer licensed are written to the ``credits_left_alone`` report.

    Returns the new metadata of the corrected items, one row per value.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    latest_photos = last_per_key(
        warehouse.read("photos"), ["photo_id"], ["accessed", "id"]
    )
    photos = materialize(
        build_manifest(latest_photos, collection).select(
            "item", "license", *_ATTRIBUTION_FIELDS
        )
    )
    photos_with_state = with_archive_state(
        photos, read_archive_state(warehouse, photos)
    )
    exclusion_reason = F.when(F.col("lookup_failed"), "lookup_failed").when(
        ~is_licensed("license"), "unlicensed"
    )
    items = materialize(
        photos_with_state.filter(F.col("exists") | F.col("lookup_failed")).withColumn(
            "reason", exclusion_reason
        )
    )
    warehouse.report("credits_left_alone", items.select("item", "reason").dropna())

    values = F.array(*(F.array(name) for name in _ATTRIBUTION_FIELDS))
    current_attribution = F.map_filter(
        F.map_from_arrays(F.lit(list(_ATTRIBUTION_FIELDS)), values),
        lambda _, value: value[0] != "",
    )
    is_outdated = F.exists(
        F.map_entries(current_attribution),
        lambda entry: (entry["key"] != "description")
        & ~entry["value"].eqNullSafe(F.col("archived")[entry["key"]]),
    )
    metadata = F.map_zip_with(
        current_attribution, "archived", lambda _, new, old: F.coalesce(new, old)
    )
    corrected_items = items.filter(F.col("reason").isNull() & is_outdated).select(
        "item", metadata.alias("metadata")
    )
    warehouse.publish("credit_requests", build_metadata_requests(corrected_items))
    return explode_metadata(corrected_items)
