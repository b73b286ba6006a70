"""Parse the JSON metadata and file listings of remote archive items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true, evaluate_once
from shutterkeep.functions.json_text import parse_json_strictly


def parse_archived_metadata(archive_items: DataFrame) -> DataFrame:
    """Return ``lookup_failed``, ``exists`` and the ``archived`` metadata map for each ``item``.

    The archive returns ``{}`` for an unknown item. Anything other than a JSON object is a failed
    lookup. Only fields that hold a non-empty string or a non-empty array of strings are kept.
    """
    parsed = parse_json_strictly("metadata", "map<string, variant>")
    normalized = F.transform_values(parsed, lambda _, value: _to_string_array(value))
    metadata = F.col("known")
    # JSON allows duplicate keys, but map keys must be unique.
    keys = F.array_distinct(F.map_keys(metadata))
    deduplicated = F.map_from_arrays(keys, F.transform(keys, lambda key: metadata[key]))
    return archive_items.select(
        "item", evaluate_once(normalized).alias("known")
    ).select(
        "item",
        metadata.isNull().alias("lookup_failed"),
        is_true(F.size(metadata) > 0).alias("exists"),
        F.map_filter(deduplicated, lambda _, values: F.size(values) > 0).alias(
            "archived"
        ),
    )


def _to_string_array(value: Column) -> Column:
    wrapped = F.array_remove(F.array(value.try_cast("string")), "")
    all_strings = F.forall(value.try_cast("array<variant>"), _is_json_string)
    return F.when(_is_json_string(value), wrapped).when(
        all_strings, value.try_cast("array<string>")
    )


def _is_json_string(value: Column) -> Column:
    return F.to_json(value).startswith('"')


def explode_archived_files(archive_items: DataFrame) -> DataFrame:
    """Return one row per ``item`` and ``filename``, with the latest ``stored_at`` if known."""
    files = archive_items.select("item", F.inline("files"))
    return files.groupBy("item", "filename").agg(F.max("stored_at").alias("stored_at"))
