"""Text file I/O: reading raw lines in file order, and TSV in the database bulk-load format."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shutterkeep.functions.columns import evaluate_once
from shutterkeep.functions.text import replace_each
from shutterkeep.operators.skew import lookup_join

NULL_FIELD = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def scan_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Recursively read the text files at ``path`` into unordered ``file`` and ``line`` rows."""
    lines = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Recursively read the text files at ``path`` into ``file``, ``line_no`` and ``line``.

    ``line_no`` is a three-field sort key rather than a line count, so large files stay splittable.
    Files are ordered by path length and then path, which puts ``part-9`` before ``part-10``.
    """
    lines = scan_lines(spark, path, line_end)
    position_cols = {
        "split": F.col("_metadata.file_block_start"),
        "at": F.monotonically_increasing_id(),
    }
    ranked = lookup_join(lines.withColumns(position_cols), _rank_files(lines), ["file"])
    rank = F.coalesce("rank", F.raise_error(F.concat(F.lit("unlisted file "), "file")))
    line_no = F.struct(rank.alias("file_rank"), "split", "at")
    return ranked.select("file", line_no.alias("line_no"), "line")


def _rank_files(lines: DataFrame) -> DataFrame:
    """Rank the scan's input files, covering both forms Spark uses for a URI without a host."""
    uris = sorted(lines.inputFiles(), key=lambda uri: (len(uri), uri))
    ranks = {
        uri_variant: rank
        for rank, uri in enumerate(uris)
        for uri_variant in (uri, uri.replace(":///", ":/", 1))
    }
    table = pa.table({"file": list(ranks), "rank": list(ranks.values())})
    return lines.sparkSession.createDataFrame(table, "file string, rank int")


def format_tsv_line(columns: Sequence[str]) -> Column:
    r"""Format the columns as an unquoted, backslash-escaped TSV line, with ``\N`` for null."""
    fields = (
        replace_each(F.col(name).cast("string"), {"\\": r"\\", **_ESCAPES})
        for name in columns
    )
    return F.concat_ws(
        "\t", *(F.coalesce(field, F.lit(NULL_FIELD)) for field in fields)
    )


def export_tsv(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], path: str
) -> None:
    """Write headerless TSV files to a new directory. ``load_tsv`` recovers the row order."""
    # Text readers strip a byte order mark at the start of a file unless it is escaped.
    line = F.regexp_replace(
        format_tsv_line(columns), rf"\A(?={_BYTE_ORDER_MARK})", r"\\"
    )
    df.orderBy(*order_by).select(line).write.text(path, lineSep="\n")


def load_tsv(
    spark: SparkSession,
    path: str,
    schema: str,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Load TSV files into the columns of ``schema``, plus ``line_no`` and ``line``.

    Fields that are missing or fail to cast are null. ``defaults`` supplies columns the files omit.
    """
    line = F.regexp_replace("line", rf"\A\\(?={_BYTE_ORDER_MARK})", "")
    lines = read_lines(spark, path).select("line_no", line.alias("line"))
    columns = [
        _unescape(F.get("fields", index)).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    split_df = lines.withColumn("fields", evaluate_once(F.split("line", "\t")))
    return split_df.select("line_no", "line", *columns).withColumns(
        dict(defaults or {})
    )


def _unescape(field: Column) -> Column:
    """Unescape a TSV field, splitting on escaped backslashes first so they can't start an escape."""
    replacements = {escape: character for character, escape in _ESCAPES.items()}
    segments = F.transform(
        F.split(field, r"\\\\"), lambda segment: replace_each(segment, replacements)
    )
    unescaped = F.when(field != NULL_FIELD, F.array_join(segments, "\\"))
    return F.when(field.contains("\\"), unescaped).otherwise(field)
