"""Catalog maintenance jobs for URLs, licenses, owners and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true
from shutterkeep.functions.images import PLACEHOLDER_MIN_PHOTOS, content_digest
from shutterkeep.functions.licenses import is_licensed
from shutterkeep.functions.text import null_if_empty
from shutterkeep.functions.urls import is_scaled_copy, original_form
from shutterkeep.operators.catalog import is_video, with_numeric_id
from shutterkeep.operators.components import connected_components
from shutterkeep.operators.mirror import with_url_parts
from shutterkeep.operators.ordering import (
    lead_value,
    group_size,
    lag_value,
    count_preceding,
    with_window_measures,
)
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize
from shutterkeep.warehouse import Warehouse


def url_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each URL, flagging videos and files that would be mirrored under a different id."""
    return with_url_parts(Warehouse(spark, data_dir, out_dir).read("photos")).select(
        "id",
        "photo_id",
        "filename",
        "url_photo_id",
        F.col("url_photo_id").eqNullSafe(F.col("photo_id")).alias("id_matches"),
        is_video().alias("is_video"),
    )


def repair_original_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``repaired_photos``: the catalog with scaled-copy URLs rewritten to original URLs.

    The repair is a heuristic (see ``url_repair_audit``), so the catalog itself is not modified.
    Returns each row's ``repaired_url`` and a ``changed`` flag.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    repaired = warehouse.read("photos").withColumns(
        {
            "original_url": original_form("original_url"),
            "changed": is_scaled_copy("original_url"),
        }
    )
    return warehouse.publish("repaired_photos", repaired).select(
        "id", "photo_id", F.col("original_url").alias("repaired_url"), "changed"
    )


def license_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each photo's license history (SCD Type 2) as evidence, since owners can relicense.

    Consecutive observations with the same license form one version, valid until the next starts.
    ``withdrawn`` flags a change from an open license to none.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    columns = ["photo_id", "accessed", "license"]
    harvested = (
        with_numeric_id(warehouse.read("source_photos")).select(*columns).dropna()
    )
    observations = materialize(
        harvested.union(warehouse.read("photos").select(*columns))
        .groupBy("photo_id", "accessed")
        .agg(F.max("license").alias("license"))
    )
    windowed = with_window_measures(
        observations,
        ["photo_id"],
        ["accessed"],
        old_license=lag_value("license"),
        place=count_preceding(),
        total=group_size(),
    )
    changes = materialize(
        windowed.filter(~F.col("license").eqNullSafe(F.col("old_license")))
    )
    versions = with_window_measures(
        changes,
        ["photo_id"],
        ["place"],
        earlier_runs=count_preceding(),
        valid_to=lead_value("accessed"),
        next_place=lead_value("place"),
    )
    return versions.select(
        "photo_id",
        (F.col("earlier_runs") + 1).cast("int").alias("version"),
        "license",
        F.col("accessed").alias("valid_from"),
        "valid_to",
        (F.coalesce("next_place", "total") - F.col("place")).alias("sightings"),
        is_true(is_licensed("old_license") & ~is_licensed("license")).alias(
            "withdrawn"
        ),
    )


def owner_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each owner: latest name, photo counts, most common license and upload range."""
    photos = Warehouse(spark, data_dir, out_dir).read("photos")
    valid_upload_time = F.when(F.col("uploaded_at") > 0, F.col("uploaded_at"))
    owner_stats = photos.groupBy("owner").agg(
        F.max_by("owner_name", F.struct("accessed", "id")).alias("owner_name"),
        F.count_distinct("owner_name").alias("names"),
        F.min(valid_upload_time).alias("first_upload"),
        F.max(valid_upload_time).alias("last_upload"),
    )
    photo_licenses = photos.select("owner", "photo_id", "license").distinct()
    photo_counts = (
        photo_licenses.groupBy("owner", "photo_id")
        .agg(F.bool_or(is_licensed("license")).alias("licensed"))
        .groupBy("owner")
        .agg(
            F.count("*").alias("photos"),
            F.count_if("licensed").alias("licensed_photos"),
        )
    )
    main_licenses = (
        photo_licenses.groupBy("owner", "license")
        .count()
        .groupBy("owner")
        .agg(
            F.min_by("license", F.struct(-F.col("count"), "license")).alias(
                "main_license"
            )
        )
    )
    return (
        owner_stats.join(photo_counts, "owner")
        .join(main_licenses, "owner")
        .select(
            "owner",
            "owner_name",
            "names",
            "photos",
            "licensed_photos",
            "main_license",
            "first_upload",
            "last_upload",
        )
    )


def duplicate_photo_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the ids of duplicate photos so that each image is archived only once.

    Groups are the connected components of photos with the same URL or content. ``group_id`` is the
    lowest id in the group. Placeholders are ignored because many unrelated photos share them.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    url_edges = _build_edges(warehouse.read("photos"), null_if_empty("original_url"))
    content_edges = _build_edges(
        warehouse.read("fetched_images"), content_digest("content")
    )
    groups = connected_components(
        url_edges.union(content_edges), "photo_id", "lowest_id"
    ).select(F.col("node").alias("photo_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(groups, sizes, ["group_id"], "inner").select(
        "photo_id", "group_id", "group_size"
    )


def _build_edges(df: DataFrame, match_key: Column) -> DataFrame:
    """Link each photo to the lowest id with its match key, giving the same groups as all pairs."""
    photo_keys = materialize(
        df.select(match_key.alias("trait"), "photo_id").distinct()
    ).dropna()
    shared_keys = (
        photo_keys.groupBy("trait")
        .agg(F.min("photo_id").alias("lowest_id"), F.count("*").alias("sharers"))
        .filter(F.col("sharers").between(2, PLACEHOLDER_MIN_PHOTOS - 1))
    )
    return lookup_join(photo_keys, shared_keys, ["trait"], "inner").select(
        "photo_id", "lowest_id"
    )
