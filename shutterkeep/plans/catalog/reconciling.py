"""Jobs that reconcile overlapping and conflicting harvest tables into one catalog."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.functions.text import to_number
from shutterkeep.operators.catalog import (
    DETAIL_COLUMNS,
    SOURCES,
    conform_photos,
    is_complete,
    rank_sources,
    reconcile,
    unify_tables,
    with_numeric_id,
)
from shutterkeep.operators.keyed import get_ignored_keys
from shutterkeep.operators.ordering import assign_ids, with_row_number
from shutterkeep.scratch import materialize
from shutterkeep.sources.dump import parse_dump_photos, parse_dump
from shutterkeep.sources.text_files import export_tsv, load_tsv
from shutterkeep.warehouse import Warehouse

# All sources of photo metadata, highest priority first.
ALL_INPUTS = (*SOURCES, "catalog", "dump")
# Load time of the tables that have no access timestamp, used as their default.
LOAD_TIME = datetime(2016, 4, 15, tzinfo=timezone.utc)
# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def conform_source_photos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Conform every harvested row to the catalog schema and add a validation ``verdict``.

    Valid rows are written to ``conformed_photos``, invalid rows to the ``unusable_photos`` report.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    conformed = conform_photos(
        warehouse.read("source_photos").drop("source"), load_time
    )
    is_valid = F.col("verdict") == "ok"
    rejected_rows = warehouse.report("unusable_photos", conformed.filter(~is_valid))
    return warehouse.publish(
        "conformed_photos", conformed.filter(is_valid)
    ).unionByName(rejected_rows)


def source_table_transfer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "by_date_1",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Copy one harvest table through a lossless TSV export and import.

    Returns the new table: new ids in the original order, each row's exported ``line``, the values
    loaded from it, and defaults for ``accessed`` and ``filepath``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    source_rows = warehouse.read("source_photos").filter(F.col("source") == source)
    columns = ["photo_id", *DETAIL_COLUMNS]
    folder = warehouse.new_folder(f"exports/{source}")
    export_tsv(source_rows, columns, ["row_id"], folder)

    defaults = {"accessed": F.lit(load_time), "filepath": F.lit(None).cast("string")}
    loaded = load_tsv(
        spark, folder, source_rows.select(*columns).schema.toDDL(), defaults
    )
    transferred = assign_ids(loaded, ["line_no"]).select(
        "id", "line", *columns, *defaults
    )
    return warehouse.publish(f"transferred_{source}", transferred)


def unify_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``unified_photos``: one row per photo from its highest-priority source, with a new id.

    Rows missing a numeric id or a detail column go to the ``incomplete_photos`` report.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    harvested = warehouse.read("source_photos")
    parsed = with_numeric_id(harvested.withColumn("raw_photo_id", F.col("photo_id")))
    warehouse.report("incomplete_photos", parsed.filter(~is_complete()))
    unified = unify_tables(rank_sources(harvested.drop("accessed")))
    return warehouse.publish(
        "unified_photos", unified.select("id", "photo_id", *DETAIL_COLUMNS, "source")
    )


def stack_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``stacked_photos``: all complete rows with new ids; ``copy_no`` numbers duplicates."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    ranked = rank_sources(warehouse.read("source_photos").drop("accessed"))
    stacked = with_row_number(
        unify_tables(ranked, dedupe=False), ["photo_id"], ["id"], "copy_no"
    )
    return warehouse.publish(
        "stacked_photos",
        stacked.select("id", "source", "photo_id", *DETAIL_COLUMNS, "copy_no"),
    )


def reconcile_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``reconciled_photos``: one record per photo, with fields merged from all inputs.

    Each field comes from the first input that has a value: the harvest tables, then the catalog,
    then the dump. Rows that do not identify a photo go to the ``unidentified_rows`` report.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    harvested = warehouse.read("source_photos")
    dump = warehouse.read("dump_lines")
    unidentified = harvested.filter(to_number("photo_id").isNull()).unionByName(
        _with_source_columns(
            parse_dump(dump).filter(~F.col("well_formed")), "dump", "line_no"
        ).select("source", "row_id", "line"),
        allowMissingColumns=True,
    )
    warehouse.report("unidentified_rows", unidentified)
    reconciled = reconcile(
        _read_all_inputs(warehouse), [*DETAIL_COLUMNS, "uploaded_at"]
    )
    return warehouse.publish("reconciled_photos", reconciled)


def _read_all_inputs(warehouse: Warehouse) -> list[DataFrame]:
    """Read each input's rows that have a photo id, with ``source``, ``priority`` and ``row_id``."""
    return [
        rank_sources(warehouse.read("source_photos")).filter(
            F.col("photo_id").isNotNull()
        ),
        _with_source_columns(warehouse.read("photos"), "catalog", "id"),
        _with_source_columns(
            parse_dump_photos(warehouse.read("dump_lines")), "dump", "line_no"
        ),
    ]


def _with_source_columns(df: DataFrame, source: str, row_id_column: str) -> DataFrame:
    priority = F.lit(ALL_INPUTS.index(source) + 1)
    return df.withColumns(
        {"source": F.lit(source), "priority": priority, "row_id": F.col(row_id_column)}
    )


def source_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the photos in each combination of inputs to show what each input contributes."""
    inputs = _read_all_inputs(Warehouse(spark, data_dir, out_dir))
    photo_sources = reduce(
        DataFrame.union, (df.select("photo_id", "source") for df in inputs)
    )
    flags = {
        f"in_{name}": F.col("source") == name for name in ("catalog", "dump", *SOURCES)
    }
    return (
        photo_sources.groupBy("photo_id")
        .agg(*(F.bool_or(is_source).alias(flag) for flag, is_source in flags.items()))
        .groupBy(*flags)
        .agg(F.count("*").alias("photos"))
    )


def duplicate_key_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the photos with harvested rows that a catalog load would skip as duplicate keys."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    incoming = with_numeric_id(warehouse.read("source_photos")).filter(
        F.col("photo_id").isNotNull()
    )
    ignored_keys = get_ignored_keys(warehouse.read("photos"), incoming, ["photo_id"])
    return ignored_keys.withColumnRenamed("in_target", "in_catalog")


def approx_catalog_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct photos and owners by source and license; totals are labelled ``all``.

    One pass builds HyperLogLog sketches per source and license. Totals merge those sketches to
    avoid a second scan.
    """
    harvested = rank_sources(Warehouse(spark, data_dir, out_dir).read("source_photos"))
    license_label = F.coalesce(F.col("license").cast("string"), F.lit("unknown"))
    # The sketch ignores empty strings, so add a prefix to count an empty owner too.
    prefixed_owner = F.concat(F.lit("@"), "owner")
    sketches = materialize(
        harvested.filter(F.col("photo_id").isNotNull())
        .groupBy("source", license_label.alias("license"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("photo_id", SKETCH_BITS).alias("photos"),
            F.hll_sketch_agg(prefixed_owner, SKETCH_BITS).alias("owners"),
        )
    )
    aggregations = [
        zero_if_null(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("photos")).alias("photos"),
        F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("owners"),
    ]
    dimensions = ["source", "license"]
    groups = sketches.groupingSets(
        [dimensions, ["source"], ["license"]], *dimensions
    ).agg(*aggregations)
    # Unlike a cube, this returns the grand total even for empty input.
    totals = groups.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)
    return totals.fillna("all", dimensions)
