"""Line deduplication by per-host frequency, using only built-in Spark functions.

A line that appears on a large fraction of a host's pages is boilerplate for that host, however rare
it is elsewhere. Counting shuffles only hashes, after map-side aggregation. Pages are then joined to
their host's boilerplate list in a single join, which is broadcast if the lists are small enough and
salted otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.columns import (
    WHITE_SPACE,
    nest_input_columns,
    let,
    unnest_input_columns,
)
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize, scratch_scope

MAX_RATIO = 0.02
MIN_PAGES = 5


def drop_boilerplate_lines(
    pages: DataFrame,
    *,
    host: str = "host",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small hosts do not lose all their
    text. Lines are split on LF, trimmed for comparison and counted once per page. Blank lines and
    lines whose ratio equals ``max_ratio`` are kept. Adds ``n_lines`` (the original line count) and
    ``n_dropped``.

    Every row counts as a page, including duplicates and rows without text. With
    ``copies_count_once``, identical texts on a host count as one page, so a heavily duplicated
    article is not mistaken for boilerplate.

    No rows are removed: a text that loses every line becomes empty, a null text stays null with
    zero lines, and pages with a null host keep their text unchanged. Texts are never truncated,
    empty input produces empty output, and input columns that share an output name are overwritten.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie in (0, 1]")
    texts_df = pages.select(F.col(host).alias("host"), F.col(text).alias("text"))
    with scratch_scope() as keep:
        boilerplate_df = keep(
            _boilerplate_by_host(texts_df, max_ratio, min_pages, copies_count_once)
        )
    joined_df = lookup_join(
        nest_input_columns(pages, host=F.col(host)), boilerplate_df, ["host"]
    )
    lines = F.split(F.col(f"row.{text}"), "\n")
    cleaned_df = joined_df.select(
        "row",
        F.array_size(lines).alias("n_lines"),
        F.filter(
            lines, lambda line: ~_sorted_array_contains(_hash_line(line), F.col("keys"))
        ).alias("kept"),
    )
    output_cols = {
        text: F.array_join("kept", "\n"),
        "n_lines": F.zeroifnull("n_lines").cast("long"),
        "n_dropped": F.zeroifnull(F.col("n_lines") - F.array_size("kept")).cast("long"),
    }
    return unnest_input_columns(cleaned_df, output_cols)


def _boilerplate_by_host(
    texts_df: DataFrame, max_ratio: float, min_pages: int, copies_count_once: bool
) -> DataFrame:
    """Return the sorted hashes (``keys``) of each host's boilerplate lines.

    Regardless of page count, a host's list is shorter than its mean lines per page / ``max_ratio``.
    """
    line_hashes = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _hash_line)
    # Add a null sentinel key once per page so the same aggregation yields the host's page count.
    exploded_hashes = F.explode(
        F.array_distinct(F.array_append(line_hashes, F.lit(None).cast("long")))
    )
    pages_df = texts_df.filter(F.col("host").isNotNull()).withColumn(
        "page", F.unhex(F.md5("text"))
    )
    lines_df = pages_df.select("host", "page", exploded_hashes.alias("key"))
    if copies_count_once:
        lines_df = lines_df.distinct()
    counts_df = materialize(
        lines_df.groupBy("host", "key").count().filter(F.col("count") >= min_pages)
    )
    totals_df = counts_df.filter(F.col("key").isNull()).select(
        "host", F.col("count").alias("total")
    )
    line_stats_df = lookup_join(
        counts_df.filter(F.col("key").isNotNull()), totals_df, ["host"], "inner"
    )
    frequent_df = line_stats_df.filter(F.col("count") / F.col("total") > max_ratio)
    return frequent_df.groupBy("host").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )


def _hash_line(line: Column) -> Column:
    """Return a 64-bit hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(key: Column, sorted_keys: Column) -> Column:
    """Check whether ``sorted_keys`` contains ``key`` using binary search.

    Calling ``array_contains`` for each line would be quadratic on hosts with very long pages.
    """
    bits = F.sequence(
        F.log2(F.array_size(sorted_keys)).cast("int"), F.lit(0), F.lit(-1)
    )

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, bit: Column) -> Column:
            next_idx = idx + F.pow(F.lit(2), bit).cast("int")
            return F.when(F.get(sorted_keys, next_idx) <= target, next_idx).otherwise(
                idx
            )

        return F.get(sorted_keys, F.aggregate(bits, F.lit(0), advance)) == target

    return F.coalesce(let(key, binary_search), F.lit(False))
