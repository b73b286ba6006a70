"""Per-work-folder upload journals, with one ``U FILE MTIME ITEM FILENAME`` line per upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import evaluate_once
from shutterkeep.functions.encoding import percent_decode, percent_encode
from shutterkeep.functions.text import to_number
from shutterkeep.operators.keyed import get_max_value, last_per_key
from shutterkeep.sources.stored import StoredTable

JOURNAL_SUFFIX = ".jnl"
_ENTRY_PREFIX = "U "


def read_journal(lines: DataFrame) -> DataFrame:
    """Parse the valid journal entries, percent-decoding ``file`` and ``filename``."""
    fields = F.regexp_extract_all(
        F.substr("line", F.lit(len(_ENTRY_PREFIX) + 1)), F.lit(r"\S+"), 0
    )
    file, mtime, item, filename = (F.get("_fields", index) for index in range(4))
    return (
        lines.filter(F.col("line").startswith(_ENTRY_PREFIX))
        .withColumn("_fields", evaluate_once(fields))
        .filter(F.size("_fields") == 4)
        .select(
            "folder",
            percent_decode(file).alias("file"),
            to_number(mtime).alias("mtime"),
            item.alias("item"),
            percent_decode(filename).alias("filename"),
            "seq",
        )
        .filter(F.col("mtime").isNotNull())
    )


def get_latest_journal_entries(lines: DataFrame) -> DataFrame:
    """Return the latest entry (by ``seq``, not mtime) and the entry count per folder and file."""
    return last_per_key(
        read_journal(lines), ["folder", "file"], ["seq"], entries=F.count("*")
    )


def journal_line() -> Column:
    """Format the journal line that records the upload of a row's ``file``."""
    fields = [percent_encode("file"), "mtime", "item", percent_encode("filename")]
    return F.concat(F.lit(_ENTRY_PREFIX), F.concat_ws(" ", *fields))


def append_journal(journal: StoredTable, uploads: DataFrame) -> DataFrame:
    """Append uploaded files to the journal, ordered by ``row_no`` within each folder.

    Metadata-only requests have no file and are skipped. Returns the ``folder``, ``row_no`` and
    ``line`` of each appended entry.
    """
    last_seq = F.lit(get_max_value(journal.read(), "seq")).cast("bigint")
    lines = uploads.filter(F.col("file").isNotNull()).select(
        (last_seq + F.col("row_no")).alias("seq"),
        "folder",
        journal_line().alias("line"),
    )
    row_no = (F.col("seq") - last_seq).cast("int")
    return journal.append(lines).select("folder", row_no.alias("row_no"), "line")
