"""Jobs that parse and validate manifests before upload."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterkeep.functions.layout import output_folder, resolve_path
from shutterkeep.operators.items import (
    ITEM_KEY,
    MetadataAction,
    forward_fill_manifests,
    group_items,
    merged_metadata,
    build_metadata_headers,
    explode_metadata,
    missing_mandatory_fields,
    with_archive_state,
)
from shutterkeep.operators.mirror import get_listed_files
from shutterkeep.operators.uploads import check_manifest_files, with_item_sizes
from shutterkeep.scratch import materialize
from shutterkeep.sources.files import explode_files, write_text_files
from shutterkeep.sources.manifests import (
    METADATA_FILE,
    TASKS_FILE,
    URLS_FILE,
    parse_manifest_rows,
    explode_named_cells,
    read_manifests,
    split_task_lines,
    unnamed_values,
    validate_manifest_header,
    with_header,
)
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.warehouse import Warehouse


def read_metadata_manifests(warehouse: Warehouse) -> DataFrame:
    """Read the manifests that contain upload metadata."""
    return filter_by_kind(warehouse.read("manifests"), "metadata")


def read_manifest_file_refs(warehouse: Warehouse) -> DataFrame:
    """Return the ``item`` and ``file`` of each valid manifest row, materialized to avoid reparsing."""
    rows = forward_fill_manifests(read_metadata_manifests(warehouse))
    return materialize(rows.select("folder", "row_no", "item", "file"))


def resolve_manifest_files(warehouse: Warehouse, manifest_rows: DataFrame) -> DataFrame:
    """Look up the files referenced by manifest rows in the file server listing."""
    paths = manifest_rows.select(
        resolve_path("folder", "file").alias("path")
    ).distinct()
    referenced_files = warehouse.read("file_listing").join(paths, "path", "left_semi")
    return check_manifest_files(manifest_rows, get_listed_files(referenced_files))


def _read_manifest_items(warehouse: Warehouse) -> DataFrame:
    return group_items(forward_fill_manifests(read_metadata_manifests(warehouse)))


def split_task_files(
    spark: SparkSession, work_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the ``tasks.csv`` of every folder under ``work_dir``, excluding videos.

    Writes a ``metadata.csv`` for the uploader and a ``urls.txt`` for the downloader to the matching
    folder under ``out_dir/split``. Returns the metadata and URL of each remaining line.
    """
    warehouse = Warehouse(spark, work_dir, out_dir)
    split_tasks = materialize(
        split_task_lines(read_manifests(spark, work_dir, TASKS_FILE))
    )
    folder = F.concat(F.lit("/split"), output_folder("folder"))
    contents = {
        METADATA_FILE: F.col("tasks.metadata_line"),
        URLS_FILE: F.array_compact("tasks.url"),
    }
    write_text_files(
        split_tasks.select(explode_files(folder, contents)), warehouse.root
    )
    return split_tasks.select("folder", F.inline("tasks"))


def manifest_cells(
    spark: SparkSession,
    work_dir: str,
    out_dir: str | None = None,
    *,
    manifest_name: str = METADATA_FILE,
) -> DataFrame:
    """Read the manifest of every folder under ``work_dir`` into a table with one row per cell.

    Headers vary between files, so each cell includes its column ``name``. Values in unnamed
    columns are written to the ``unnamed_values`` report.
    """
    rows = materialize(
        parse_manifest_rows(with_header(read_manifests(spark, work_dir, manifest_name)))
    )
    Warehouse(spark, work_dir, out_dir).report("unnamed_values", unnamed_values(rows))
    return explode_named_cells(rows)


def manifest_header_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    item_optional: bool = False,
) -> DataFrame:
    """Validate each manifest's header, returning a ``usable`` flag and the underlying counts."""
    manifests = read_metadata_manifests(Warehouse(spark, data_dir, out_dir))
    return validate_manifest_header(manifests, item_optional).select(
        "folder",
        "bad_names",
        "file_columns",
        "item_columns",
        "mediatype_columns",
        "usable",
    )


def manifest_fill_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    default_item: str | None = "loose-files",
    default_collections: str = "inbox; review",
) -> DataFrame:
    """Return each row's item and collections after forward-filling empty cells."""
    manifests = read_metadata_manifests(Warehouse(spark, data_dir, out_dir))
    return forward_fill_manifests(manifests, default_item, default_collections).select(
        "folder",
        "row_no",
        "item",
        F.array_join("collections", ";").alias("collections"),
        "file",
    )


def manifest_file_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the files referenced by manifests, adding ``found`` and ``overwritten`` flags.

    The archive keeps only a file's base name, so a later row with the same item and filename
    overwrites an earlier one.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    last_row_no = F.max("row_no").over(Window.partitionBy(*ITEM_KEY, "filename"))
    files = resolve_manifest_files(
        warehouse, read_manifest_file_refs(warehouse)
    ).select("folder", "row_no", "item", "path", "filename", "found", "size", "mtime")
    return files.withColumn("overwritten", F.col("row_no") < last_row_no)


def item_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each item's file count and size; the archive uses the size to choose a server."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    rows = read_manifest_file_refs(warehouse)
    items = rows.select(*ITEM_KEY).dropna().distinct()
    return with_item_sizes(items, resolve_manifest_files(warehouse, rows))


def item_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group manifest rows by item and list each item's metadata values in order."""
    return explode_metadata(_read_manifest_items(Warehouse(spark, data_dir, out_dir)))


def metadata_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the request headers for each item's manifest metadata."""
    items = _read_manifest_items(Warehouse(spark, data_dir, out_dir))
    return items.select(*ITEM_KEY, F.inline(build_metadata_headers("metadata")))


def merge_item_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preview each item's post-upload metadata for every ``MetadataAction``.

    If the archive lookup failed for an item, only ``replace`` can be previewed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    items = with_archive_state(
        materialize(_read_manifest_items(warehouse)), warehouse.read("archive_items")
    )
    previews = [
        F.struct(
            F.lit(action.value).alias("action"),
            merged_metadata(action).alias("metadata"),
        )
        for action in MetadataAction
    ]
    return explode_metadata(items.select(*ITEM_KEY, F.inline(F.array(*previews))))


def validate_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the mandatory fields absent from each item's manifest metadata.

    The ``outcome`` is ``inherited`` if the archive has the field, ``missing`` if it does not, and
    ``unknown`` if the archive lookup failed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    missing_fields = _read_manifest_items(warehouse).select(
        *ITEM_KEY, F.explode(missing_mandatory_fields("metadata")).alias("name")
    )
    outcome = (
        F.when(F.col("lookup_failed"), "unknown")
        .when(F.map_contains_key("archived", F.col("name")), "inherited")
        .otherwise("missing")
    )
    fields_with_state = with_archive_state(
        materialize(missing_fields), warehouse.read("archive_items")
    )
    return fields_with_state.select(*ITEM_KEY, "name", outcome.alias("outcome"))
