"""Parse the bulk dump that seeds a catalog: one photo per line, in 23 tab-separated fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column, is_true, evaluate_once
from shutterkeep.functions.encoding import percent_decode
from shutterkeep.functions.licenses import license_code
from shutterkeep.functions.text import null_if_empty, to_number

FIELD_COUNT = 23
# 1-based positions of the fields that we use.
PHOTO_ID = 1
OWNER = 2
OWNER_NAME = 3
UPLOAD_TIME = 5
TITLE = 7
DOWNLOAD_URL = 15
LICENSE_URL = 17
ORIGINAL_SECRET = 21
ORIGINAL_EXTENSION = 22
VIDEO_FLAG = 23


def split_fields_strict(line: ColumnLike) -> Column:
    """Split a line on tabs only."""
    return F.split(line, "\t")


def split_fields_lenient(line: ColumnLike) -> Column:
    """Split on tabs or runs of spaces, to recover lines whose tabs were expanded in transit."""
    has_space_run = as_column(line).contains("  ")
    return F.when(has_space_run, F.split(line, "\t| {2,}")).otherwise(
        split_fields_strict(line)
    )


def download_url(fields: ColumnLike) -> Column:
    """Return the download URL field, or null if it is missing or empty."""
    return null_if_empty(_get_field(DOWNLOAD_URL, fields))


def _get_field(position: int, fields: ColumnLike = "_fields") -> Column:
    return F.get(fields, position - 1)


def extract_dump(lines: DataFrame, lenient: bool = True) -> DataFrame:
    """Extract the queue columns ``photo_id``, ``original_url`` and ``accepted`` from ``line``."""
    split_fields = split_fields_lenient if lenient else split_fields_strict
    photo_id = to_number(_get_field(PHOTO_ID))
    url = download_url("_fields")
    accepted = photo_id.isNotNull() & url.isNotNull()
    return (
        lines.withColumn("_fields", evaluate_once(split_fields("line")))
        .withColumns({"photo_id": photo_id, "original_url": url, "accepted": accepted})
        .drop("_fields")
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed attribution columns, which are valid only if ``well_formed``."""
    photo_id = to_number(_get_field(PHOTO_ID))
    typed_columns = {
        "photo_id": photo_id,
        "license": license_code(_get_field(LICENSE_URL)),
        "original_url": _get_field(DOWNLOAD_URL),
        "owner": _get_field(OWNER),
        "owner_name": percent_decode(_get_field(OWNER_NAME), plus_is_space=True),
        "title": percent_decode(_get_field(TITLE), plus_is_space=True),
        "uploaded_at": to_number(_get_field(UPLOAD_TIME)),
        "original_secret": null_if_empty(_get_field(ORIGINAL_SECRET)),
        "original_extension": null_if_empty(_get_field(ORIGINAL_EXTENSION)),
        "is_video": is_true(_get_field(VIDEO_FLAG) == "1"),
        "well_formed": (F.size("_fields") == FIELD_COUNT) & photo_id.isNotNull(),
    }
    split_df = lines.withColumn("_fields", evaluate_once(split_fields_strict("line")))
    return split_df.withColumns(typed_columns).drop("_fields")


def parse_dump_photos(lines: DataFrame) -> DataFrame:
    """Return typed photo records, dropping malformed lines."""
    return parse_dump(lines).filter("well_formed").drop("line", "well_formed")
