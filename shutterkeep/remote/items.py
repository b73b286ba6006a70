"""Fetch the metadata and file listings of existing archive items."""

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import evaluate_once
from shutterkeep.functions.json_text import parse_json_strictly
from shutterkeep.functions.text import to_number
from shutterkeep.operators.items import forward_fill_manifests
from shutterkeep.plans.archive.manifests import read_metadata_manifests
from shutterkeep.plans.archive.uploads import get_failed_lookups_table
from shutterkeep.remote.client import Client, Request
from shutterkeep.scratch import materialize
from shutterkeep.shipping import map_rows
from shutterkeep.sources.archive_items import parse_archived_metadata
from shutterkeep.warehouse import Warehouse

ITEM_CLIENT = Client(attempts=3, retry_pause=10)
# Parse the metadata object as a string, because the table stores it as raw JSON.
_RESPONSE_SCHEMA = "struct<metadata string, files array<struct<name string, size string, mtime string>>>"


def fetch_archive_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    endpoint: str,
    client: Client = ITEM_CLIENT,
    default_item: str | None = None,
) -> DataFrame:
    """Upsert into ``archive_items`` every item referenced by a valid manifest.

    Run this before an upload, which would otherwise merge with stale metadata. Each item is
    requested once, at ``endpoint/ITEM``, however many folders reference it. A failed lookup leaves
    existing data intact and is recorded in ``failed_lookups``, which blocks the item's uploads
    until a lookup succeeds.

    Returns each item with its ``exists`` and ``lookup_failed`` flags.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    items = get_manifest_item_ids(warehouse, default_item)

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            response = client.call(
                Request("GET", f"{endpoint}/{quote(row['item'], safe='')}")
            )
            yield {
                **row,
                "body": response.body.decode(errors="replace") if response.ok else None,
            }

    partitioned = items.repartition(spark.sparkContext.defaultParallelism, "item")
    responses = map_rows(
        partitioned, fetch_partition, "item string, body string", batch_rows=100
    )
    return record_lookups(warehouse, responses)


def get_manifest_item_ids(
    warehouse: Warehouse, default_item: str | None = None
) -> DataFrame:
    """Return the distinct ``item`` values referenced by valid manifests."""
    manifest_rows = forward_fill_manifests(
        read_metadata_manifests(warehouse),
        default_item,
        item_optional=default_item is not None,
    )
    return manifest_rows.select("item").dropna().distinct()


def record_lookups(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Store each ``item``'s response (a JSON ``body``, null on failure) and return its outcome."""
    parsed = materialize(_parse_lookup_responses(responses))
    outcomes = parse_archived_metadata(parsed).select("item", "exists", "lookup_failed")
    succeeded = parsed.join(outcomes.filter("lookup_failed"), "item", "left_anti")
    warehouse.maintained("archive_items").upsert(succeeded)
    get_failed_lookups_table(warehouse).upsert(
        outcomes.filter("lookup_failed"), removed=succeeded
    )
    return outcomes


def _parse_lookup_responses(responses: DataFrame) -> DataFrame:
    response = F.col("answer")
    metadata = F.when(
        response.isNotNull(), F.coalesce(response["metadata"], F.lit("{}"))
    )
    files = F.transform(
        response["files"],
        lambda file: F.struct(
            file["name"].alias("filename"),
            to_number(file["size"]).alias("size"),
            to_number(file["mtime"]).alias("stored_at"),
        ),
    )
    parsed = responses.withColumn(
        "answer", evaluate_once(parse_json_strictly("body", _RESPONSE_SCHEMA))
    )
    return parsed.select("item", metadata.alias("metadata"), files.alias("files"))
