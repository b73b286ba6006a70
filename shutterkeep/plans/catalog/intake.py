"""Ingestion of all sources into ``photos``, the catalog read by download and archive jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.catalog import (
    DETAIL_COLUMNS,
    SOURCES,
    truncate_to_widths,
    is_complete,
    rank_sources,
    with_numeric_id,
)
from shutterkeep.operators.keyed import get_max_value, get_new_rows
from shutterkeep.operators.ordering import assign_ids
from shutterkeep.plans.catalog.reconciling import LOAD_TIME
from shutterkeep.scratch import materialize
from shutterkeep.sources.dump import parse_dump
from shutterkeep.sources.search_pages import explode_page_entries, parse_pages
from shutterkeep.sources.stored import StoredTable
from shutterkeep.steps import run_concurrently
from shutterkeep.warehouse import Warehouse


def enqueue_all_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new photos from the dump, the harvest tables and the search pages to the catalog.

    The first valid row per photo is kept, in that source order, and ids continue without gaps.
    Reruns append new photos from any source. Invalid rows go to the ``unusable_sources`` report.

    Returns the full catalog with the ``origin`` of each row.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    lines = parse_dump(warehouse.read("dump_lines"))
    harvested = warehouse.read("source_photos")
    pages = materialize(parse_pages(warehouse.read("search_pages")))
    complete_rows = rank_sources(harvested).filter(is_complete())
    candidates = (
        get_dump_candidates(lines, F.array(F.lit(0), "line_no"))
        .union(
            _to_candidates(
                complete_rows, F.col("source"), F.array("priority", "row_id")
            )
        )
        .union(get_page_candidates(pages))
    )
    invalid_rows = with_numeric_id(harvested).filter(
        ~is_complete() | ~F.col("source").isin(*SOURCES)
    )
    rejects = unusable_lines(lines).union(
        _to_rejects(invalid_rows, "unusable_row", "row_id")
    )
    run_concurrently(
        spark,
        lambda: warehouse.report(
            "unusable_sources", rejects.union(unusable_results(pages))
        ),
        lambda: add_to_catalog(warehouse, materialize(candidates)),
    )
    return read_catalog_with_origins(warehouse).drop("filepath")


def get_dump_candidates(parsed_lines: DataFrame, sort_key: Column) -> DataFrame:
    """Return the licensed photos from parsed dump lines as catalog candidates."""
    licensed = parsed_lines.filter(F.col("well_formed") & F.col("license").isNotNull())
    return _to_candidates(licensed, F.lit("dump"), sort_key)


def get_page_candidates(parsed_pages: DataFrame) -> DataFrame:
    """Return the complete entries from parsed search pages as catalog candidates."""
    sort_key = F.array(F.lit(len(SOURCES) + 1), "seq", "position")
    return _to_candidates(
        explode_page_entries(parsed_pages).filter(is_complete()),
        F.lit("search"),
        sort_key,
    )


def unusable_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``reason`` and location (``place``) of each malformed or unlicensed dump line."""
    reason = F.when(~F.col("well_formed"), "malformed_line").when(
        F.col("license").isNull(), "unlicensed_line"
    )
    return _to_rejects(parsed_lines, reason, "line_no").dropna(subset="reason")


def unusable_results(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``reason`` and location (``place``) of each rejected search page or entry."""
    rejected_pages = _to_rejects(
        parsed_pages.filter(~F.col("readable")), "unreadable_page", "seq"
    )
    incomplete_entries = explode_page_entries(parsed_pages).filter(~is_complete())
    return rejected_pages.union(
        _to_rejects(incomplete_entries, "incomplete_entry", "seq", "position")
    ).distinct()


def add_to_catalog(warehouse: Warehouse, candidates: DataFrame) -> None:
    """Append the first candidate, ordered by ``place``, for each photo not yet in the catalog.

    Origins are written first. If a run fails between the two writes, the next run overwrites the
    origins of those ids. ``candidates`` is read more than once, so materialize it first if it is
    expensive to compute.
    """
    catalog = warehouse.maintained("photos", "photo_id")
    max_id = get_max_value(catalog.newest(), "id")
    # Key-range pruning costs two passes over the candidates, so skip it for an empty catalog.
    existing_rows = catalog.near(candidates) if max_id else catalog.read()
    new_rows = get_new_rows(existing_rows, candidates, ["photo_id"], ["place"])
    rows_with_ids = assign_ids(new_rows, ["place"], start=max_id + 1)
    # Upserts force a merge on every later read, so upsert only if a failed run left orphaned ids.
    origins = _get_origins_table(warehouse)
    if origins.read().filter(F.col("id") > max_id).isEmpty():
        origins.append(rows_with_ids)
    else:
        origins.upsert(rows_with_ids)
    catalog.append(rows_with_ids)


def read_catalog_with_origins(warehouse: Warehouse) -> DataFrame:
    """Read ``photos`` with each row's ``origin``, defaulting to ``catalog`` if none is recorded."""
    origins = _get_origins_table(warehouse).read()
    return (
        warehouse.read("photos")
        .join(origins, "id", "left")
        .fillna({"origin": "catalog"})
    )


def _get_origins_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("photo_origins", "id bigint, origin string", ["id"])


def _to_candidates(df: DataFrame, origin: Column, sort_key: Column) -> DataFrame:
    def col_or_null(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None)

    return truncate_to_widths(df).select(
        "photo_id",
        *DETAIL_COLUMNS,
        F.coalesce(col_or_null("accessed"), F.lit(LOAD_TIME)).alias("accessed"),
        col_or_null("uploaded_at").cast("bigint").alias("uploaded_at"),
        origin.alias("origin"),
        sort_key.alias("place"),
    )


def _to_rejects(
    df: DataFrame, reason: Column | str, *location_columns: str
) -> DataFrame:
    return df.select(
        F.lit(reason).alias("reason"),
        F.to_json(F.struct(*location_columns)).alias("place"),
    )
