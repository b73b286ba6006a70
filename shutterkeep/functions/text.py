"""String parsing and normalization helpers shared by all formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column

# The same six characters as \s in a JVM regular expression.
WHITE_SPACE = " \t\n\v\f\r"


def to_number(text: ColumnLike, max_digits: int = 18) -> Column:
    """Parse text as a bigint, returning null unless it is 1 to ``max_digits`` ASCII digits."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def is_blank(text: ColumnLike) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(r"\S")


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnLike) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def distinct_words(text: ColumnLike) -> Column:
    """Return the sorted, distinct, lowercased words, preserving punctuation and accents."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0))
    )


def replace_each(text: ColumnLike, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    result = as_column(text)
    for old, new in replacements.items():
        result = F.replace(result, F.lit(old), F.lit(new))
    return result
