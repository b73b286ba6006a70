"""Jobs that ingest file server work folders into tables and export journals as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ceil_divide
from shutterkeep.functions.layout import output_folder, parent_folder, work_folder
from shutterkeep.operators.keyed import get_max_value
from shutterkeep.operators.ordering import assign_ids, with_row_number
from shutterkeep.operators.skew import lookup_join
from shutterkeep.plans.archive.uploads import get_journal_table
from shutterkeep.scratch import materialize
from shutterkeep.sources.files import (
    collect_ordered_lines,
    scan_files,
    with_text,
    write_text_files,
)
from shutterkeep.sources.journal import (
    JOURNAL_SUFFIX,
    journal_line,
    get_latest_journal_entries,
)
from shutterkeep.sources.manifests import METADATA_FILE
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.warehouse import Warehouse

# Sequence offset for ingested lines, above the range of any input table they may later be merged with.
COLLECTED_SEQ = 1 << 50


def collect_work_folders(
    spark: SparkSession,
    work_dir: str,
    out_dir: str | None = None,
    *,
    manifest_name: str = METADATA_FILE,
    data_dir: str | None = None,
) -> DataFrame:
    """Sync ``file_listing``, ``manifests`` and ``log_lines`` with the given work folders.

    File, manifest and journal rows are replaced only for folders that have files under
    ``work_dir``; all other rows are preserved. Pass ``data_dir`` if its input tables also cover
    these folders, so that their stale rows are deleted too. Paths are relative to ``work_dir``,
    and a folder's ``.jnl`` files are read in filename order.

    Returns the number of ``files``, ``bytes``, ``manifests`` and ``journals`` per folder.
    """
    warehouse = Warehouse(spark, data_dir or work_dir, out_dir)
    files = scan_files(spark, work_dir).withColumn(
        "folder", work_folder(parent_folder("path"))
    )
    filename = F.col("filename")
    is_manifest = filename == manifest_name
    is_journal = filename.endswith(JOURNAL_SUFFIX)
    folders = materialize(
        files.groupBy("folder").agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.count_if(is_manifest).alias("manifests"),
            F.count_if(is_journal).alias("journals"),
        )
    )
    text_files = materialize(
        with_text(files.filter(is_manifest | is_journal), work_dir)
    )

    def filter_to_scanned_folders(df: DataFrame) -> DataFrame:
        return lookup_join(df, folders, ["folder"], "left_semi")

    listing_table = warehouse.maintained("file_listing")
    manifests_table = warehouse.maintained("manifests")
    existing_files = filter_to_scanned_folders(
        listing_table.read().withColumn("folder", work_folder(parent_folder("path")))
    )
    listing_table.upsert(
        files, removed=existing_files.join(files, "path", "left_anti").distinct()
    )
    scanned_manifests = text_files.filter(is_manifest).withColumn(
        "kind", F.lit("metadata")
    )
    existing_manifests = filter_to_scanned_folders(
        filter_by_kind(manifests_table.read(), "metadata")
    )
    manifests_table.upsert(
        scanned_manifests,
        removed=existing_manifests.join(scanned_manifests, "folder", "left_anti"),
    )

    log_table = warehouse.maintained("log_lines")
    exploded_lines = F.posexplode(F.split("content", "\n")).alias("place", "line")
    scanned_lines = (
        text_files.filter(is_journal)
        .select("path", "folder", exploded_lines)
        .filter(F.col("line") != "")
    )
    existing_lines = materialize(
        filter_to_scanned_folders(filter_by_kind(log_table.read(), "journal"))
    )
    stale_lines, new_lines = _diff_journals(existing_lines, scanned_lines)
    journal_table = warehouse.table("journal", "seq bigint, folder string, line string")
    max_seq = max(
        get_max_value(log_table.read(), "seq"),
        get_max_value(journal_table.read(), "seq"),
        COLLECTED_SEQ,
    )
    numbered_lines = assign_ids(new_lines, ["folder", "line_no"], "seq", max_seq + 1)
    log_table.upsert(
        numbered_lines.withColumn("kind", F.lit("journal")), removed=stale_lines
    )
    return folders


def _diff_journals(
    existing_lines: DataFrame, scanned_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to delete and to insert, starting at each folder's first mismatch.

    Earlier lines keep their ``seq``, so they do not supersede entries that jobs have since appended.
    """
    old = with_row_number(
        existing_lines, ["folder"], ["seq"], "line_no"
    ).withColumnRenamed("line", "was")
    new = with_row_number(scanned_lines, ["folder"], ["path", "place"], "line_no")
    joined = materialize(old.join(new, ["folder", "line_no"], "full"))
    mismatches = joined.filter(~F.col("was").eqNullSafe(F.col("line")))
    first_mismatch = mismatches.groupBy("folder").agg(F.min("line_no").alias("first"))
    changed = lookup_join(joined, first_mismatch, ["folder"], "inner").filter(
        F.col("line_no") >= F.col("first")
    )
    return (
        changed.select("seq").dropna(),
        changed.select("folder", "line_no", "line").dropna(),
    )


def export_journals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lines_per_file: int = 10_000,
) -> DataFrame:
    """Export each folder's journal as text, compacted to the latest entry per file.

    Output goes to a new folder under ``journals``, split into numbered part files to limit file
    size. Returns the exported lines, with a per-folder ``line_no``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    entries = get_latest_journal_entries(get_journal_table(warehouse).read())
    latest_lines = materialize(
        entries.select("folder", "seq", journal_line().alias("line"))
    )
    lines = with_row_number(latest_lines, ["folder"], ["seq"], "line_no").select(
        "folder", "line_no", "line"
    )

    part = ceil_divide(F.col("line_no"), lines_per_file).alias("part")
    parts = lines.groupBy("folder", part).agg(
        collect_ordered_lines("line_no", F.col("line")).alias("lines")
    )
    path = F.format_string(f"%s/%09d{JOURNAL_SUFFIX}", output_folder("folder"), "part")
    write_text_files(parts.withColumn("path", path), warehouse.new_folder("journals"))
    return lines
