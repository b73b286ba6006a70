"""Build archive items from manifest rows, merge in archived metadata and create request headers.

Metadata is a map from field names to lists of values. Every window and array here is limited to
one manifest, which was read as a single value and therefore fits in a task.
"""

import re
from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column, is_true
from shutterkeep.functions.encoding import header_value
from shutterkeep.functions.text import null_if_empty, replace_each
from shutterkeep.operators.skew import lookup_join
from shutterkeep.sources.archive_items import parse_archived_metadata
from shutterkeep.sources.manifests import parse_manifest_rows, validate_manifest_header

ITEM_KEY = ["folder", "item"]
# The archive rejects new items that lack these fields.
REQUIRED_FIELDS = ["mediatype", "collection"]
# Manifest columns with special handling, which are not simply appended to the item's metadata.
_STRUCTURAL_FIELDS = ("item", "collection", "file")


class MetadataAction(Enum):
    """How an upload handles the metadata of an item that already exists in the archive."""

    UPDATE = "update"
    REPLACE = "replace"
    KEEP = "keep"


def forward_fill_manifests(
    manifests: DataFrame,
    default_item: str | None = None,
    default_collections: str = "",
    item_optional: bool = False,
) -> DataFrame:
    """Parse valid manifests into rows of ``item``, ``collections``, ``file`` and other ``fields``.

    A missing item or missing collections are forward-filled from the previous row, and the first
    row falls back to the defaults. ``default_collections`` is separated by commas or semicolons.
    With ``item_optional``, a manifest without an item column is also valid.
    """
    valid_manifests = validate_manifest_header(manifests, item_optional).filter(
        "usable"
    )
    parsed_rows = parse_manifest_rows(valid_manifests).select(
        "folder",
        "row_no",
        _get_cell_by_name("item").alias("item"),
        _filter_non_empty_cells(lambda name: name == "collection")["value"].alias(
            "collections"
        ),
        _get_cell_by_name("file").alias("file"),
        _filter_non_empty_cells(lambda name: ~name.isin("", *_STRUCTURAL_FIELDS)).alias(
            "fields"
        ),
    )
    defaults = [
        name.strip() for name in re.split("[,;]", default_collections) if name.strip()
    ]
    collections = F.when(F.size("collections") > 0, F.col("collections"))
    return parsed_rows.withColumns(
        {
            "item": _forward_fill(F.col("item"), F.lit(default_item)),
            "collections": _forward_fill(
                collections, F.lit(defaults).cast("array<string>")
            ),
        }
    )


def get_generated_manifest_rows(
    manifest: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Convert a manifest with one column per field to the ``forward_fill_manifests`` schema."""
    cells = [
        F.struct(F.lit(name).alias("name"), F.col(name).alias("value"))
        for name in field_names
        if name not in _STRUCTURAL_FIELDS
    ]
    fields = F.filter(F.array(*cells), lambda cell: cell["value"] != "")
    collections = F.array("collection")
    return manifest.select(
        "folder",
        "row_no",
        "item",
        collections.alias("collections"),
        "file",
        fields.alias("fields"),
    )


def _get_cell_by_name(name: str) -> Column:
    return null_if_empty(
        F.get("cells", F.array_position("names", name).cast("int") - 1)
    )


def _filter_non_empty_cells(name_filter: Callable[[Column], Column]) -> Column:
    cells = F.arrays_zip(F.col("names").alias("name"), F.col("cells").alias("value"))
    return F.filter(
        cells, lambda cell: name_filter(cell["name"]) & (cell["value"] != "")
    )


def _forward_fill(value: Column, default: Column) -> Column:
    window = Window.partitionBy("folder").orderBy("row_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.coalesce(F.last(value, ignorenulls=True).over(running_window), default)


def group_items(manifest_rows: DataFrame) -> DataFrame:
    """Aggregate forward-filled rows into one row per ``folder`` and ``item`` with its ``metadata``.

    Values are collected in row order, then column order. Collections come from the last row only.
    """
    grouped = (
        manifest_rows.filter(F.col("item").isNotNull())
        .groupBy(*ITEM_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("row_no", "collections", "fields"))
            ).alias("rows")
        )
        .select(
            *ITEM_KEY,
            F.element_at("rows", -1)["collections"].alias("collections"),
            F.flatten("rows.fields").alias("fields"),
        )
    )
    names = F.array_distinct("fields.name")
    values = F.transform(
        names,
        lambda name: F.filter("fields", lambda field: field["name"] == name)["value"],
    )
    metadata = F.map_from_arrays(
        F.array_append(names, "collection"), F.concat(values, F.array("collections"))
    )
    return grouped.select(
        *ITEM_KEY,
        F.map_filter(metadata, lambda _, values: F.size(values) > 0).alias("metadata"),
    )


def with_archive_state(items: DataFrame, archive_items: DataFrame) -> DataFrame:
    """Add ``lookup_failed``, ``exists`` and the ``archived`` metadata. ``items`` is read twice."""
    joined = lookup_join(items, parse_archived_metadata(archive_items), ["item"])
    # The archive sets the identifier itself, so it must not be sent back.
    archived = F.map_filter("archived", lambda name, _: name != "identifier")
    empty_map = F.create_map().cast("map<string, array<string>>")
    return joined.withColumns(
        {
            "lookup_failed": is_true(F.col("lookup_failed")),
            "exists": is_true(F.col("exists")),
            "archived": F.coalesce(archived, empty_map),
        }
    )


def merged_metadata(action: MetadataAction | str) -> Column:
    """Return the item's metadata after ``action``, or null if it depends on a failed lookup."""
    action = MetadataAction(action)
    incoming = F.col("metadata")
    existing = F.col("archived")
    if action is MetadataAction.REPLACE:
        return _with_default_title(incoming)
    if action is MetadataAction.UPDATE:
        merged = _with_default_title(_coalesce_metadata(incoming, existing))
    else:
        merged = F.when(F.col("exists"), existing).otherwise(
            _with_default_title(incoming)
        )
    return F.when(~F.col("lookup_failed"), merged)


def _coalesce_metadata(metadata: Column, fallback: Column) -> Column:
    return F.map_zip_with(
        metadata, fallback, lambda _, left, right: F.coalesce(left, right)
    )


def _with_default_title(metadata: Column) -> Column:
    return _coalesce_metadata(metadata, F.create_map(F.lit("title"), F.array("item")))


def missing_mandatory_fields(metadata: ColumnLike) -> Column:
    """Return the names of the required fields that are missing from the metadata."""
    return F.array_except(F.lit(REQUIRED_FIELDS), F.map_keys(metadata))


def explode_metadata(items: DataFrame) -> DataFrame:
    """Explode ``metadata`` into one row per value: ``name``, 1-based ``position`` and ``value``."""
    other_columns = [name for name in items.columns if name != "metadata"]
    return (
        items.select(*other_columns, F.explode("metadata").alias("name", "values"))
        .select(
            *other_columns, "name", F.posexplode("values").alias("position", "value")
        )
        .withColumn("position", F.col("position") + 1)
    )


def build_metadata_headers(metadata: ColumnLike) -> Column:
    """Convert metadata to an array of request headers with ``name``, ``header`` and ``value``."""
    return F.flatten(
        F.transform(F.map_entries(as_column(metadata)), _build_field_headers)
    )


def _build_field_headers(entry: Column) -> Column:
    """Build one header per value of a field, numbering them if there are several.

    Proxies reject ``_`` in header names, so it is escaped as ``--``, which the archive decodes.
    """
    name, values = entry["key"], entry["value"]

    def build_header(value: Column, index: Column) -> Column:
        number = F.when(
            F.size(values) > 1, F.format_string("%02d", index + 1)
        ).otherwise("")
        header_name = F.concat(
            F.lit("x-archive-meta"), number, F.lit("-"), replace_each(name, {"_": "--"})
        )
        return F.struct(
            name.alias("name"),
            header_name.alias("header"),
            header_value(value).alias("value"),
        )

    return F.transform(values, build_header)
