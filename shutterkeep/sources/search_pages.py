"""Parse recorded photo search API responses, each a JSON page of up to 500 entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true, evaluate_once
from shutterkeep.functions.json_text import parse_json_strictly
from shutterkeep.functions.text import to_number

ENTRY_FIELDS = ("id", "license", "url_o", "owner", "ownername", "title")
# Sort key that puts entries in arrival order.
ENTRY_ORDER = ("seq", "position")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages by ``seq``."""
    return pages.dropDuplicates(["seq"])


def parse_pages(
    pages: DataFrame, entry_fields: Sequence[str] = ENTRY_FIELDS
) -> DataFrame:
    """Add a ``readable`` flag, plus ``page``, ``pages`` and ``entries`` for readable pages.

    Only unreadable pages keep their ``body``. Every value is parsed as a string, because the
    service quotes numbers inconsistently.
    """
    entry_schema = ", ".join(f"{name}: string" for name in entry_fields)
    schema = f"struct<photos: struct<page: string, pages: string, photo: array<struct<{entry_schema}>>>>"
    payload = F.col("_parsed.photos")
    columns = {
        "page": _parse_page_number(payload["page"]),
        "pages": _parse_page_number(payload["pages"]),
        "entries": payload["photo"],
    }
    is_readable = is_true(
        columns["page"].isNotNull()
        & columns["pages"].isNotNull()
        & F.forall(columns["entries"], F.isnotnull)
    )
    return (
        pages.withColumn("_parsed", evaluate_once(parse_json_strictly("body", schema)))
        .withColumn("readable", is_readable)
        .withColumns(
            {
                name: F.when(F.col("readable"), column)
                for name, column in columns.items()
            }
        )
        .withColumn("body", F.when(~F.col("readable"), F.col("body")))
        .drop("_parsed")
    )


def _parse_page_number(text: Column) -> Column:
    return to_number(text, max_digits=9).cast("int")


def parse_page_headers(pages: DataFrame) -> DataFrame:
    """Parse only the pagination columns that cursors need: ``readable``, ``page`` and ``pages``."""
    return parse_pages(pages, ["id"]).drop("fetched_at", "body", "entries")


def filter_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the raw records of unreadable pages, such as error or truncated responses."""
    return parsed_pages.filter(~F.col("readable")).select(
        "seq", "task_id", "worker", "fetched_at", "body"
    )


def explode_page_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one typed row per page entry, with its 1-based ``position`` in the page."""
    entries = parsed_pages.select(
        "*", F.posexplode("entries").alias("_index", "_entry")
    )
    return entries.select(
        "seq",
        (F.col("_index") + 1).alias("position"),
        "task_id",
        "page",
        "pages",
        to_number("_entry.id").alias("photo_id"),
        to_number("_entry.license", max_digits=3).cast("int").alias("license"),
        F.col("_entry.url_o").alias("original_url"),
        F.col("_entry.owner").alias("owner"),
        F.col("_entry.ownername").alias("owner_name"),
        F.col("_entry.title").alias("title"),
        F.col("fetched_at").alias("accessed"),
    )
