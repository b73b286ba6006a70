"""Audit jobs that reconcile the archive with the catalog and the upload journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true, evaluate_once
from shutterkeep.functions.layout import MIRROR_ROOT, join_path, mirror_directory
from shutterkeep.functions.licenses import license_url
from shutterkeep.functions.urls import base_name
from shutterkeep.operators.attribution import ARCHIVED_COLLECTION, item_name
from shutterkeep.operators.downloads import DONE
from shutterkeep.operators.keyed import last_per_key, with_exists_flag
from shutterkeep.operators.skew import lookup_join
from shutterkeep.plans.archive.uploads import get_journal_table
from shutterkeep.scratch import materialize
from shutterkeep.sources.archive_items import (
    explode_archived_files,
    parse_archived_metadata,
)
from shutterkeep.sources.journal import read_journal
from shutterkeep.warehouse import Warehouse


def _get_archived_photos(warehouse: Warehouse, collection: str) -> DataFrame:
    """Return the ``photo_id`` and ``archived`` metadata of photos that have an archive item."""
    photo_id = F.substring_index("item", "-", -1).try_cast("bigint")
    items = warehouse.read("archive_items").filter(
        F.col("item") == item_name(collection, photo_id)
    )
    return (
        parse_archived_metadata(items)
        .filter(F.col("exists"))
        .select(photo_id.alias("photo_id"), "archived")
    )


def _get_mirrored_photos(file_listing: DataFrame) -> DataFrame:
    """Return the non-empty files whose path matches the mirror layout, with their ``photo_id``."""
    filename = base_name("path")
    mirror_files = file_listing.filter(
        F.col("path").startswith(MIRROR_ROOT) & (F.col("size") > 0)
    ).withColumn(
        "photo_id",
        evaluate_once(F.substring_index(filename, "_", 1).try_cast("bigint")),
    )
    in_expected_dir = F.col("path") == join_path(mirror_directory("photo_id"), filename)
    return mirror_files.filter(
        in_expected_dir & filename.startswith(F.concat("photo_id", F.lit("_")))
    )


def archive_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: str = ARCHIVED_COLLECTION,
) -> DataFrame:
    """Count downloaded, mirrored and archived photos per license.

    The stages are counted independently; ``unsaved`` photos have reached none of them.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    photos = (
        warehouse.read("photos")
        .groupBy("photo_id")
        .agg(F.min_by("license", "id").alias("license"))
        .join(warehouse.read("downloads"), "photo_id", "left")
    )
    mirrored_photos = _get_mirrored_photos(warehouse.read("file_listing"))
    photos = with_exists_flag(photos, mirrored_photos, ["photo_id"], "mirrored")
    photos = with_exists_flag(
        photos, _get_archived_photos(warehouse, collection), ["photo_id"], "archived"
    )
    is_downloaded = is_true(F.col("status") == DONE)
    return photos.groupBy("license").agg(
        F.count("*").alias("photos"),
        F.count_if(is_downloaded).alias("downloaded"),
        F.count_if(F.col("status") > DONE).alias("failed"),
        F.count_if("mirrored").alias("mirrored"),
        F.count_if("archived").alias("archived"),
        F.count_if(~(is_downloaded | F.col("mirrored") | F.col("archived"))).alias(
            "unsaved"
        ),
    )


def journal_archive_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the journal with the archive; any ``state`` except ``confirmed`` needs review."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    archive_items = warehouse.read("archive_items")
    journal_files = materialize(
        read_journal(get_journal_table(warehouse).read())
        .groupBy("item", "filename")
        .agg(
            F.max("mtime").alias("journal_mtime"),
            F.count_distinct("folder").alias("folders"),
        )
    )
    items = archive_items.select("item", F.col("files").isNotNull().alias("has_list"))
    archived_files = explode_archived_files(archive_items).withColumn(
        "listed", F.lit(True)
    )
    state = (
        F.when(F.col("has_list").isNull(), "no_item")
        .when(~F.col("has_list"), "unknown")
        .when(F.col("listed").isNull(), "no_file")
        .when(F.col("stored_at").isNull(), "undated")
        .when(F.col("stored_at") < F.col("journal_mtime"), "stale")
        .otherwise("confirmed")
    )
    return (
        lookup_join(journal_files, items, ["item"])
        .join(archived_files, ["item", "filename"], "left")
        .select(
            "item",
            "filename",
            "journal_mtime",
            "folders",
            "stored_at",
            state.alias("state"),
        )
    )


def archive_attribution_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: str = ARCHIVED_COLLECTION,
) -> DataFrame:
    """Find archived titles, creators and licenses that differ from the latest catalog record."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    photos = warehouse.read("photos").select(
        "photo_id", "accessed", "id", "title", "owner_name", "license"
    )
    catalog_fields = {
        "title": "title",
        "creator": "owner_name",
        "licenseurl": license_url("license"),
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("name"),
            F.concat_ws("", value).alias("catalog_value"),
            F.concat_ws(";", F.col("archived")[name]).alias("archived_value"),
        )
        for name, value in catalog_fields.items()
    ]
    return (
        last_per_key(photos, ["photo_id"], ["accessed", "id"])
        .join(_get_archived_photos(warehouse, collection), "photo_id")
        .select("photo_id", F.inline(F.array(*comparisons)))
        .filter(F.col("catalog_value") != F.col("archived_value"))
    )
