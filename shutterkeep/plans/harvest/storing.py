"""Jobs that ingest photos from recorded search pages.

Photos are written first and cursors last, and each insert is deduplicated against its own target
table. An interrupted run is therefore completed by the next one without lost or duplicate rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.bloom import build_bloom_filter, with_bloom_test
from shutterkeep.operators.catalog import (
    DETAIL_COLUMNS,
    is_complete,
    prepare_catalog_entries,
    with_numeric_id,
)
from shutterkeep.operators.keyed import first_per_key, with_exists_flag
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.tasks import advance_task_cursors, with_counts
from shutterkeep.plans.loading import append_with_ids
from shutterkeep.scratch import materialize
from shutterkeep.sources.search_pages import (
    ENTRY_ORDER,
    deduplicate_pages,
    explode_page_entries,
    parse_pages,
    filter_unreadable_pages,
)
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.steps import run_concurrently
from shutterkeep.warehouse import Warehouse


class _HarvestWriter:
    """Writes the results of one kind of search, parsing its pages only once."""

    def __init__(self, warehouse: Warehouse, kind: str):
        self._warehouse = warehouse
        self._kind = kind
        task_ids = self.tasks().select("task_id")
        pages = lookup_join(
            warehouse.read("search_pages"), task_ids, ["task_id"], "left_semi"
        )
        self.pages = materialize(parse_pages(deduplicate_pages(pages)))
        self.entries = explode_page_entries(self.pages)
        valid_entries = prepare_catalog_entries(self.entries).drop("page", "pages")
        self.photos = materialize(
            first_per_key(valid_entries, ["photo_id"], ENTRY_ORDER)
        )

    def tasks(self) -> DataFrame:
        """Read the current state of the tasks of this kind."""
        return filter_by_kind(self._warehouse.read("search_tasks"), self._kind)

    def store(self, *inserts: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run the inserts and report rejects, then advance the cursors.

        Returns the rows added by each insert.
        """
        *added, _ = run_concurrently(
            self._warehouse.spark, *inserts, self._set_rejects_aside
        )
        self._warehouse.maintained("search_tasks").upsert(
            advance_task_cursors(self.tasks(), self.pages)
        )
        return added

    def add_to_catalog(self) -> DataFrame:
        """Append new photos to the catalog, which also queues them for download."""
        catalog = self._warehouse.maintained("photos")
        return append_with_ids(
            catalog, self._photos_not_in(catalog.read()), ENTRY_ORDER
        )

    def add_to_source(self, source: str) -> DataFrame:
        """Append the photos not yet in ``source_photos`` for the given source."""
        table = self._warehouse.maintained("source_photos")
        existing = with_numeric_id(table.read().filter(F.col("source") == source))
        new_photos = self._photos_not_in(existing).withColumn("source", F.lit(source))
        return with_numeric_id(
            append_with_ids(table, new_photos, ENTRY_ORDER, "row_id")
        )

    def _set_rejects_aside(self) -> None:
        invalid_entries = self.entries.filter(~is_complete())
        self._warehouse.report(
            f"unreadable_{self._kind}_pages", filter_unreadable_pages(self.pages)
        )
        self._warehouse.report(f"unstorable_{self._kind}_entries", invalid_entries)

    def _photos_not_in(self, existing: DataFrame) -> DataFrame:
        return self.photos.join(
            existing.select("photo_id").distinct(), "photo_id", "left_anti"
        )


def harvest_prefix_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append photos from prefix searches to the catalog and advance the task cursors.

    Returns the full catalog, with ``is_new`` marking the rows added by this run.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    existing = warehouse.read("photos").withColumn("is_new", F.lit(False))
    writer = _HarvestWriter(warehouse, "prefix")
    [added] = writer.store(writer.add_to_catalog)
    catalog = existing.unionByName(added.withColumn("is_new", F.lit(True)))
    return catalog.select("id", "photo_id", *DETAIL_COLUMNS, "accessed", "is_new")


def harvest_slice_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append photos from slice searches to the ``by_date`` source and advance the task cursors.

    Returns each slice's new cursor and its ``entries`` counted by outcome in this run: ``skipped``
    (invalid), ``inserted`` or ``ignored`` (duplicate).
    """
    writer = _HarvestWriter(Warehouse(spark, data_dir, out_dir), "slice")
    [added] = writer.store(lambda: writer.add_to_source("by_date"))

    page_counts = writer.pages.groupBy("task_id").agg(
        F.count_if("readable").alias("pages_read")
    )
    entry_counts = writer.entries.groupBy("task_id").agg(
        F.count("*").alias("entries"), F.count_if(~is_complete()).alias("skipped")
    )
    inserted_photos = writer.photos.join(added, "photo_id", "left_semi")
    insert_counts = inserted_photos.groupBy("task_id").agg(
        F.count("*").alias("inserted")
    )
    cursors = writer.tasks().select("task_id", "page_total", "page_current")
    return with_counts(cursors, page_counts, entry_counts, insert_counts).withColumn(
        "ignored", F.col("entries") - F.col("skipped") - F.col("inserted")
    )


def harvest_term_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append photos from term searches to the ``queries`` source and the download queue.

    Returns the photos that this run added to either. ``added_to_table`` marks those added to the
    source, and ``queue_id`` is set for those added to the queue.
    """
    writer = _HarvestWriter(Warehouse(spark, data_dir, out_dir), "term")
    added, queued = writer.store(
        lambda: writer.add_to_source("queries"), writer.add_to_catalog
    )
    return (
        with_exists_flag(writer.photos, added, ["photo_id"], "added_to_table")
        .join(
            queued.select("photo_id", F.col("id").alias("queue_id")), "photo_id", "left"
        )
        .filter(F.col("added_to_table") | F.col("queue_id").isNotNull())
        .select(
            "photo_id",
            "task_id",
            *DETAIL_COLUMNS,
            "accessed",
            "added_to_table",
            "queue_id",
        )
    )


def flatten_search_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all recorded pages into one typed row per search result.

    Values are not truncated and photos are not deduplicated. Error responses and truncated
    responses are written to the ``unreadable_pages`` report.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    pages = materialize(parse_pages(deduplicate_pages(warehouse.read("search_pages"))))
    warehouse.report("unreadable_pages", filter_unreadable_pages(pages))
    return explode_page_entries(pages).drop("accessed")


def known_photo_prefilter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Write ``known_photo_filter``, a Bloom filter of the catalog, and probe it with found photos.

    A photo whose ``maybe_known`` is false is definitely new and needs no catalog lookup. If the
    catalog is unchanged, pass ``rebuild=False`` to reuse the stored filter and skip the catalog scan.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if rebuild:
        bloom_filter = build_bloom_filter(warehouse.read("photos"), "photo_id")
        stored_filter = warehouse.publish("known_photo_filter", bloom_filter)
    else:
        stored_filter = warehouse.stored("known_photo_filter")
    entries = explode_page_entries(
        parse_pages(deduplicate_pages(warehouse.read("search_pages")))
    )
    entry_counts = (
        prepare_catalog_entries(entries)
        .groupBy("photo_id")
        .agg(F.count("*").alias("entries"))
    )
    return with_bloom_test(entry_counts, "photo_id", stored_filter, "maybe_known")
