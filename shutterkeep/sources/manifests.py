"""Parse upload manifests: one small CSV file per work folder, each with its own header.

Spark's CSV reader needs one schema for all files and does not number records, so each manifest is
loaded as a single string and parsed with regular expressions. A file is the unit of work: any
per-manifest grouping or sort is bounded by the size of that string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, evaluate_once
from shutterkeep.functions.layout import parent_folder, work_folder
from shutterkeep.functions.text import is_blank, replace_each
from shutterkeep.functions.urls import mentions_video
from shutterkeep.sources.files import scan_files, with_text

METADATA_FILE = "metadata.csv"
TASKS_FILE = "tasks.csv"
URLS_FILE = "urls.txt"

# Possessive quantifiers never backtrack, so matching is linear and stack-safe on long cells.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_LINE_END_PATTERN = r"\r\n|\r|\n"
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:{_LINE_END_PATTERN}|\z)"
_INDEX_SUFFIX_PATTERN = r"\[[0-9]+\]"


def read_manifests(
    spark: SparkSession, root: str, file_name: str = METADATA_FILE
) -> DataFrame:
    """Read the ``content`` of each file named ``file_name``, with its root-relative ``folder``."""
    files = (
        scan_files(spark, root).filter(F.col("filename") == file_name).select("path")
    )
    folder = work_folder(parent_folder("path")).alias("folder")
    return with_text(files, root).select(folder, "content")


def _parse_cells(record: ColumnLike) -> Column:
    """Split a CSV record into unquoted values, replacing quoted line breaks with spaces."""
    single_line = F.concat(F.lit(","), F.regexp_replace(record, _LINE_END_PATTERN, " "))
    return F.transform(
        F.regexp_extract_all(single_line, F.lit(f",({_CELL_PATTERN})"), 1), _unquote
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'
    unescaped = replace_each(F.regexp_extract(cell, pattern, 1), {'""': '"'})
    suffix = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def with_header(manifests: DataFrame) -> DataFrame:
    """Add ``header`` (the first record's cells) and ``names`` (the same without ``[n]`` suffixes)."""
    header = _parse_cells(F.regexp_extract("content", _RECORD_PATTERN, 1))
    names = F.transform(
        "header", lambda cell: F.regexp_replace(cell, rf"{_INDEX_SUFFIX_PATTERN}\z", "")
    )
    return manifests.withColumn("header", evaluate_once(header)).withColumn(
        "names", evaluate_once(names)
    )


def validate_manifest_header(
    manifests: DataFrame, item_optional: bool = False
) -> DataFrame:
    """Add header validation counts and ``usable``, which is true if the header is valid for upload.

    Column names become HTTP headers, so their character set is restricted. ``file`` must appear
    exactly once, as must ``item`` unless it is optional; ``mediatype`` may appear at most once.
    """
    valid_name_pattern = rf"\A(?:[-A-Za-z_]+(?:{_INDEX_SUFFIX_PATTERN})?)?\z"
    counts = {
        "bad_names": F.size(
            F.filter("header", lambda cell: ~cell.rlike(valid_name_pattern))
        ),
        "file_columns": _count_columns_named("file"),
        "item_columns": _count_columns_named("item"),
        "mediatype_columns": _count_columns_named("mediatype"),
    }
    is_usable = (
        (F.col("bad_names") == 0)
        & (F.col("file_columns") == 1)
        & F.col("item_columns").between(0 if item_optional else 1, 1)
        & (F.col("mediatype_columns") <= 1)
    )
    return with_header(manifests).withColumns(counts).withColumn("usable", is_usable)


def _count_columns_named(name: str) -> Column:
    return F.size("names") - F.size(F.array_remove("names", name))


def parse_manifest_rows(manifests_with_header: DataFrame) -> DataFrame:
    """Return ``folder``, ``row_no``, ``names`` and ``cells`` for each record after the header.

    Records with only blank cells are dropped but still count toward ``row_no``.
    """
    records = F.posexplode(F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1))
    return (
        manifests_with_header.select(
            "folder", "names", records.alias("row_no", "_record")
        )
        .filter(F.col("row_no") > 0)
        .select(
            "folder",
            "row_no",
            "names",
            evaluate_once(_parse_cells("_record")).alias("cells"),
        )
        .filter(~is_blank(F.array_join("cells", "")))
    )


def explode_named_cells(manifest_rows: DataFrame) -> DataFrame:
    """Return one row per manifest row and named column. Missing cells become empty strings."""
    cells = manifest_rows.select("*", F.posexplode("names").alias("_index", "name"))
    return cells.filter(F.col("name") != "").select(
        "folder",
        "row_no",
        (F.col("_index") + 1).alias("col_no"),
        "name",
        F.coalesce(F.get("cells", F.col("_index")), F.lit("")).alias("value"),
    )


def unnamed_values(manifest_rows: DataFrame) -> DataFrame:
    """Return the non-empty values that an upload would drop because their column has no name."""
    cells = manifest_rows.select("*", F.posexplode("cells").alias("_index", "value"))
    is_unnamed = F.coalesce(F.get("names", F.col("_index")), F.lit("")) == ""
    return cells.filter(is_unnamed & (F.col("value") != "")).select(
        "folder", "row_no", (F.col("_index") + 1).alias("col_no"), "value"
    )


def split_task_lines(task_files: DataFrame) -> DataFrame:
    """Parse a task file's ``content`` into ``tasks``: line number, metadata line and URL.

    A task file is a manifest with the download URL in an extra trailing column. Lines that mention
    a video are dropped. A line without a URL, such as the header, passes through unchanged.
    """
    lines = F.transform(F.split("content", "\n"), _split_task_line)
    tasks = F.transform(F.filter(lines, lambda task: task["wanted"]), _drop_wanted_flag)
    return task_files.select("folder", evaluate_once(tasks).alias("tasks"))


def _split_task_line(line: Column, index: Column) -> Column:
    last_cell = F.substring_index(line, ",", -1)
    has_url = line.contains(",") & last_cell.rlike(r"(?s)\Ahttps?://.")
    line_without_url = F.left(line, F.length(line) - F.length(last_cell) - 1)
    return F.struct(
        (index + 1).alias("line_no"),
        F.when(has_url, line_without_url).otherwise(line).alias("metadata_line"),
        F.when(has_url, last_cell).alias("url"),
        ((line != "") & ~mentions_video(line)).alias("wanted"),
    )


def _drop_wanted_flag(task: Column) -> Column:
    return task.dropFields("wanted")
