"""Extract the search terms to harvest from the query log."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.text import is_blank, strip
from shutterkeep.operators.keyed import first_per_key
from shutterkeep.scratch import materialize

# A line that starts with one of these characters is a typo or an injection attempt.
LEADING_PUNCTUATION = ",`~^<>.?/_=|\\:;-'"
MAX_TERM_LENGTH = 255


def term_rejection_reason() -> Column:
    """Return the reason a log ``line`` is not a valid search term, or null if it is valid."""
    line = F.col("line")
    return (
        F.when(line.contains("http"), "link")
        .when(is_blank(line), "blank")
        .when(line.contains("}"), "brace")
        .when(F.substring(line, 1, 1).isin(*LEADING_PUNCTUATION), "punctuation")
    )


def filter_query_log(lines: DataFrame) -> DataFrame:
    """Drop the lines that are not valid search terms."""
    return lines.filter(term_rejection_reason().isNull())


def normalize_term() -> Column:
    """Trim and truncate a log ``line`` to the form stored in a task."""
    return F.substring(strip("line"), 1, MAX_TERM_LENGTH)


def deduplicate_lines(lines: DataFrame, keep: str = "singletons") -> DataFrame:
    """Return the lines that occur exactly once, or all distinct lines with ``keep="distinct"``."""
    if keep == "distinct":
        return lines.select("line").distinct()
    if keep == "singletons":
        return lines.groupBy("line").count().filter(F.col("count") == 1).select("line")
    raise ValueError(f"keep must be 'singletons' or 'distinct', not {keep!r}")


def shuffle_terms(lines: DataFrame, seed: int) -> DataFrame:
    """Add each line's ``query`` and ``shuffle_key``, a sort key for a reproducible random order.

    Randomizing the order keeps an interrupted harvest from covering only the start of the alphabet.
    """
    shuffle_key = F.md5(F.concat(F.lit(str(seed)), "line"))
    return lines.withColumns({"query": normalize_term(), "shuffle_key": shuffle_key})


def count_logged_terms(lines: DataFrame) -> DataFrame:
    """Count ``searches`` per case-insensitive ``term``, keeping its first spelling as ``query``."""
    queries = filter_query_log(lines).select("seq", normalize_term().alias("query"))
    terms = queries.withColumn("term", F.lower("query"))
    return first_per_key(terms, ["term"], ["seq"], searches=F.count("*"))


def find_frequent_values(
    df: DataFrame, column: str, min_support: float, count_column: str
) -> DataFrame:
    """Return the non-null values in at least a ``min_support`` fraction of rows, with exact counts.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates, and a second pass counts
    only those. The long tail of rare values is never shuffled.
    """
    candidates = df.freqItems([column], min_support / 2).first()[0]
    candidate = F.when(F.col(column).isin(candidates), F.col(column))
    counts = materialize(
        df.groupBy(candidate.alias(column)).agg(F.count("*").alias(count_column))
    )
    total_rows = counts.agg(F.sum(count_column)).first()[0] or 0
    min_count = math.ceil(Fraction(str(min_support)) * total_rows)
    return counts.filter(F.col(column).isNotNull() & (F.col(count_column) >= min_count))
