"""Jobs that bootstrap the catalog and its download queue from the bulk dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import evaluate_once
from shutterkeep.functions.text import null_if_empty
from shutterkeep.functions.urls import file_name, is_scaled_copy, original_form
from shutterkeep.operators.catalog import DETAIL_COLUMNS, first_catalog_rows
from shutterkeep.operators.keyed import first_per_key, get_ignored_keys
from shutterkeep.operators.skew import lookup_join
from shutterkeep.plans.loading import enqueue, get_queue_table
from shutterkeep.scratch import materialize
from shutterkeep.sources.dump import (
    download_url,
    parse_dump_photos,
    extract_dump,
    split_fields_lenient,
    parse_dump,
    split_fields_strict,
)
from shutterkeep.sources.text_files import export_tsv, load_tsv, read_lines
from shutterkeep.steps import run_concurrently
from shutterkeep.warehouse import Warehouse


def dump_import(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    *,
    lenient: bool = True,
    line_end: str = "\n",
) -> DataFrame:
    """Load the dump's text files into the download queue with sequential ids.

    Photo ids and URLs are staged in TSV files, which any database can also load. The first line per
    photo is kept, and ids follow line order. Lines missing either value go to the
    ``rejected_dump_lines`` report. With ``lenient``, consecutive spaces also act as a delimiter.

    Returns the full queue: ``id``, ``photo_id`` and ``original_url``.
    """
    warehouse = Warehouse(spark, dump_dir, out_dir)
    extracted = extract_dump(read_lines(spark, dump_dir, line_end), lenient)
    is_rejected = ~F.col("accepted")
    reject_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("file", "line")
    }
    pruned = materialize(extracted.withColumns(reject_columns))
    warehouse.report(
        "rejected_dump_lines", pruned.filter(is_rejected).select(*reject_columns)
    )
    loaded = _round_trip_tsv(
        warehouse, pruned.filter("accepted"), "line_no", "exports/dump"
    )
    enqueue(warehouse, loaded, ["line_no"], "dump")
    return get_queue_table(warehouse).read().drop("origin")


def queue_merge_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the harvested photos to the queue after the dump's photos.

    Every run first enqueues any dump photos missing from the queue. Photos already queued keep
    their id and URL; keys skipped for that reason go to the ``ignored_queue_keys`` report.

    Returns the full queue, where ``origin`` is ``dump`` or ``catalog``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    queue = get_queue_table(warehouse)
    _, loaded = run_concurrently(
        spark,
        lambda: _enqueue_dump_table(warehouse),
        lambda: _round_trip_tsv(
            warehouse, warehouse.read("photos"), "id", "exports/catalog"
        ),
    )
    warehouse.report(
        "ignored_queue_keys", get_ignored_keys(queue.read(), loaded, ["photo_id"])
    )
    enqueue(warehouse, loaded, ["line_no"], "catalog")
    return queue.read()


def _enqueue_dump_table(warehouse: Warehouse) -> None:
    dump_photos = extract_dump(warehouse.read("dump_lines")).filter("accepted")
    enqueue(warehouse, dump_photos, ["line_no"], "dump")


def _round_trip_tsv(
    warehouse: Warehouse, photos: DataFrame, order_by: str, folder_name: str
) -> DataFrame:
    folder = warehouse.new_folder(folder_name)
    export_tsv(photos, ["photo_id", "original_url"], [order_by], folder)
    return load_tsv(warehouse.spark, folder, "photo_id bigint, original_url string")


def dump_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every well-formed dump line as a typed record with all attribution fields.

    Duplicates are kept. Malformed lines go to the ``malformed_dump_lines`` report with their line
    numbers.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    lines = warehouse.read("dump_lines")
    malformed = parse_dump(lines).filter(~F.col("well_formed"))
    warehouse.report("malformed_dump_lines", malformed.select(*lines.columns))
    records = parse_dump_photos(lines).select(
        "line_no", "photo_id", *DETAIL_COLUMNS, "uploaded_at", "is_video"
    )
    return warehouse.publish("dump_records", records)


def dump_shift_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the URLs extracted by strict and lenient field splitting for each dump file.

    Splitting on consecutive spaces recovers the URL from a line with missing tabs (``rescued``),
    but a double space in a title shifts all later fields (``shifted``, or ``lost`` if no URL is
    found).
    """
    urls = F.struct(
        download_url(split_fields_strict("line")).alias("strict"),
        download_url(split_fields_lenient("line")).alias("lenient"),
    )
    strict = F.col("strict")
    lenient = F.col("lenient")
    return (
        Warehouse(spark, data_dir, out_dir)
        .read("dump_lines")
        .select("dump_file", F.inline(F.array(urls)))
        .groupBy("dump_file")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(strict == lenient).alias("agreeing"),
            F.count_if(strict != lenient).alias("shifted"),
            F.count_if(strict.isNotNull() & lenient.isNull()).alias("lost"),
            F.count_if(strict.isNull() & lenient.isNotNull()).alias("rescued"),
            F.count_if(strict.isNull() & lenient.isNull()).alias("unusable"),
        )
    )


def url_repair_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how often a repaired URL matches the original's file name, per dump file.

    The repair is wrong when an original has a different secret from its scaled copies. Accuracy is
    measured on photos that were also harvested: ``confirmed`` out of ``comparable``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    repaired_names = materialize(
        parse_dump_photos(warehouse.read("dump_lines"))
        .withColumn("name", evaluate_once(file_name("original_url")))
        .filter(is_scaled_copy("name"))
        .select(
            "line_no", "dump_file", "photo_id", original_form("name").alias("guess")
        )
    )
    return (
        lookup_join(repaired_names, _get_harvested_names(warehouse), ["photo_id"])
        .groupBy("dump_file")
        .agg(
            F.count("*").alias("repairable"),
            F.count("harvested").alias("comparable"),
            F.count_if(F.col("guess") == F.col("harvested")).alias("confirmed"),
        )
        .withColumn("confirmed_share", F.try_divide("confirmed", "comparable"))
    )


def rebuild_original_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``rebuilt_urls``: each dump photo's original URL, built from its secret and extension.

    The dump links to scaled copies but also includes the original's secret and extension, so no
    heuristic is needed. The first line per photo with both values is used, and videos are excluded.
    ``confirmed`` flags a matching file name in the catalog; it is null for photos not in it.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    original_name = F.concat(
        "photo_id", F.lit("_"), "original_secret", F.lit("_o."), "original_extension"
    )
    directory = null_if_empty(F.regexp_extract("original_url", r"\A[^?#]*/", 0))
    candidates = (
        parse_dump_photos(warehouse.read("dump_lines"))
        .filter(~F.col("is_video"))
        .select(
            "photo_id",
            "line_no",
            evaluate_once(F.concat(directory, original_name)).alias("rebuilt_url"),
        )
        .filter(F.col("rebuilt_url").isNotNull())
    )
    is_confirmed = file_name("rebuilt_url") == F.col("harvested")
    rebuilt = (
        first_per_key(candidates, ["photo_id"], ["line_no"])
        .join(_get_harvested_names(warehouse), "photo_id", "left")
        .select("photo_id", "rebuilt_url", is_confirmed.alias("confirmed"))
    )
    return warehouse.publish("rebuilt_urls", rebuilt)


def _get_harvested_names(warehouse: Warehouse) -> DataFrame:
    names = warehouse.read("photos").withColumn("harvested", file_name("original_url"))
    return first_catalog_rows(names, "harvested")
