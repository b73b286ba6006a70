"""Helpers for image URLs, whose file names have the form ``<photo id>_<secret>_o.jpg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column
from shutterkeep.functions.text import to_number

MAX_FILE_NAME_BYTES = 255


def base_name(path: ColumnLike) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def file_name(url: ColumnLike) -> Column:
    """Extract a URL's file name without the query string or fragment. It may be empty."""
    return base_name(F.substring_index(F.substring_index(url, "?", 1), "#", 1))


def name_number(name: ColumnLike) -> Column:
    """Parse the photo id prefix of a file name, or return null if it has none."""
    return to_number(F.substring_index(name, "_", 1))


def extension(name: ColumnLike) -> Column:
    """Return the lowercased file extension, or an empty string if there is none."""
    name = as_column(name)
    return F.when(
        name.contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise("")


def is_writable_name(name: ColumnLike) -> Column:
    """Check whether a file system would accept the file name."""
    name = as_column(name)
    return ~name.isin("", ".", "..") & (F.octet_length(name) <= MAX_FILE_NAME_BYTES)


def is_scaled_copy(url: ColumnLike) -> Column:
    """Check whether a URL or file name points to a resized JPEG rather than the original."""
    url = as_column(url)
    return url.endswith(".jpg") & ~url.endswith("_o.jpg")


def original_form(url: ColumnLike) -> Column:
    """Map a resized JPEG's URL or file name to the original's, leaving other values unchanged."""
    url = as_column(url)
    stem = F.left(url, F.length(url) - len(".jpg"))
    return F.when(is_scaled_copy(url), F.concat(stem, F.lit("_o.jpg"))).otherwise(url)


def mentions_video(text: ColumnLike) -> Column:
    """Check for "video" in the text. Video URLs redirect to a player and cannot be mirrored."""
    return as_column(text).contains("video")
