"""Storage layout: sharded directory trees with one level per digit of the photo id."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column
from shutterkeep.functions.encoding import percent_decode, percent_encode
from shutterkeep.functions.text import replace_each
from shutterkeep.functions.urls import is_writable_name, name_number

MIRROR_ROOT = "/mirror/"
STORE_ROOT = "/store/"
# Folder names that contain NUL, start with an escape prefix, or collide with our output files.
_RESERVED_SEGMENT = (
    r"\x00|\A%[=+.]|\A(_incoming|(metadata|tasks)\.csv|urls\.txt|\d{9,}\.jnl)\z"
)


class Layout(Enum):
    """Sharding depth: how many of an id's zero-padded digits become directory levels."""

    FIXED_11 = "fixed11"
    MIN_10 = "min10"


def sharded_directory(number: ColumnLike, root: str, layout: Layout | str) -> Column:
    """Build the sharded directory for a number under ``root``, without a trailing slash."""
    digits = as_column(number).cast("string")
    if Layout(layout) is Layout.FIXED_11:
        depth = F.lit(11)
    else:
        depth = F.greatest(F.lit(10), F.length(digits))
    shard_path = F.array_join(F.split(F.lpad(digits, depth, "0"), ""), "/")
    return F.concat(F.lit(f"{root.rstrip('/')}/"), shard_path)


def join_path(directory: ColumnLike, name: ColumnLike) -> Column:
    """Join a directory and a name, returning null if either is null."""
    return F.concat(directory, F.lit("/"), name)


def parent_folder(path: ColumnLike) -> Column:
    """Remove the last slash and everything after it from a path."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def mirror_directory(photo_id: ColumnLike) -> Column:
    """Return a photo's directory in the mirror."""
    return sharded_directory(photo_id, MIRROR_ROOT, Layout.FIXED_11)


def mirror_path(name: ColumnLike) -> Column:
    """Build the mirror path from a file name's photo id prefix; null if it has no such prefix."""
    return join_path(mirror_directory(name_number(name)), name)


def store_path(photo_id: ColumnLike, name: ColumnLike) -> Column:
    """Return the path of a photo's file in the variable-depth store."""
    return join_path(sharded_directory(photo_id, STORE_ROOT, Layout.MIN_10), name)


def numbered_path(number: ColumnLike) -> Column:
    """A relative path for a batch or page: 1234567 is ``0/001/234/567``.

    Grouping the digits keeps directories small however many batches there are.
    """
    digits = F.format_string("%010d", as_column(number))
    return F.regexp_replace(digits, r"([0-9]{3})([0-9]{3})([0-9]{3})\z", "/$1/$2/$3")


def format_numbered_path(number: int) -> str:
    """Compute ``numbered_path`` in plain Python, to look up a single batch or page."""
    digits = f"{number:010d}"
    return "/".join([digits[:-9], digits[-9:-6], digits[-6:-3], digits[-3:]])


def resolve_path(folder: ColumnLike, file_path: ColumnLike) -> Column:
    """Resolve a manifest file path, removing ``.`` segments and repeated or trailing slashes."""
    file_path = as_column(file_path)
    path = F.when(file_path.startswith("/"), file_path).otherwise(
        join_path(folder, file_path)
    )
    normalized = F.regexp_replace(path, r"\A(?:\./+)++|/\.?(?=/|\z)", "")
    return F.regexp_replace(normalized, r"\A\z", "/")


def output_folder(folder: ColumnLike) -> Column:
    """Encode a work folder name as a path under an output folder; see ``work_folder``.

    Valid names are unchanged. A segment is escaped only if it could allow path traversal, collide
    with one of our files or be rejected by a file system. It is then percent-encoded and prefixed
    with ``%=``; if too long, it continues in subdirectories prefixed with ``%+``. Relative names
    are placed under ``/%.``.
    """
    folder = as_column(folder)
    is_relative = ~folder.startswith("/") & (folder != "")
    segments = F.split(
        F.when(is_relative, folder).otherwise(F.substr(folder, F.lit(2))), "/"
    )
    prefix = F.when(is_relative, "/%./").when(folder != "", "/")
    return F.coalesce(
        F.concat(prefix, F.array_join(F.transform(segments, _escape_segment), "/")),
        folder,
    )


def _escape_segment(segment: Column) -> Column:
    is_safe = is_writable_name(segment) & ~segment.rlike(_RESERVED_SEGMENT)
    encoded = replace_each(percent_encode(segment), {".": "%2E"})
    chunked = F.regexp_replace(encoded, "(.{250})(?=.)", "$1/%+")
    return F.when(is_safe, segment).otherwise(F.concat(F.lit("%="), chunked))


def work_folder(path: ColumnLike) -> Column:
    """Recover the work folder name from a path produced by ``output_folder``."""

    def unescape_segment(segment: Column) -> Column:
        decoded = percent_decode(F.substr(segment, F.lit(3)))
        return F.when(segment.startswith("%="), decoded).otherwise(segment)

    unchunked = F.regexp_replace(
        F.regexp_replace(path, r"\A/%\./", ""), r"(?<=[^/]{252})/%\+", ""
    )
    return F.array_join(F.transform(F.split(unchunked, "/"), unescape_segment), "/")
