"""Validation of fetched payloads without decoding the image."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column, is_true

# The service returns the same placeholder image for all removed photos. A URL or payload shared by
# at least this many photos is treated as a placeholder.
PLACEHOLDER_MIN_PHOTOS = 10
# Hex-encoded header (magic bytes) and trailer of a complete file in each format.
SIGNATURES = {
    "jpg": ("FFD8FF", "FFD9"),
    "png": ("89504E470D0A1A0A", "49454E44AE426082"),
    "gif": ("47494638", "3B"),
}


def has_payload(content: ColumnLike) -> Column:
    """Check whether a fetch returned any bytes."""
    return is_true(F.length(content) > 0)


def image_format(content: ColumnLike) -> Column:
    """Detect the image format from its magic bytes, or return null if unrecognized."""
    content = as_column(content)
    return F.coalesce(
        *(
            F.when(content.startswith(F.lit(bytes.fromhex(header))), format_name)
            for format_name, (header, _) in SIGNATURES.items()
        )
    )


def is_whole_image(content: ColumnLike) -> Column:
    """Check whether the payload ends with its format's trailer; null for unrecognized formats."""
    content = as_column(content)
    return F.coalesce(
        *(
            F.when(
                content.startswith(F.lit(bytes.fromhex(header))),
                content.endswith(F.lit(bytes.fromhex(trailer))),
            )
            for header, trailer in SIGNATURES.values()
        )
    )


def content_digest(content: ColumnLike) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle instead of the payload; null if there is none."""
    return F.when(has_payload(content), F.unhex(F.sha2(content, 256)))
