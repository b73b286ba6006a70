"""License attribution and archive manifest metadata for photos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column
from shutterkeep.functions.encoding import escape_html
from shutterkeep.functions.layout import join_path
from shutterkeep.functions.licenses import license_clause, license_url
from shutterkeep.functions.times import utc_text
from shutterkeep.functions.urls import file_name

PHOTO_SITE = "https://photos.example.com"
# Previously archived photos are in the first collection; new photos go to the second.
ARCHIVED_COLLECTION = "open-0001"
COLLECTION = "open-0002"
CONTRIBUTOR = "Open Picture Trust"
IMAGE_FOLDER = "img"
# Header row of a generated manifest.
MANIFEST_COLUMNS = (
    "item",
    "file",
    "mediatype",
    "collection",
    "title",
    "creator",
    "language",
    "description",
    "contributor",
    "date",
    "licenseurl",
)


def item_name(collection: str, photo_id: ColumnLike = "photo_id") -> Column:
    """Return the name of a photo's archive item."""
    return F.concat(F.lit(f"{collection}-"), photo_id)


def with_license(photos: DataFrame) -> DataFrame:
    """Add ``license_url`` and ``license_clause``, both null for an unknown license."""
    return photos.withColumns(
        {
            "license_url": license_url("license"),
            "license_clause": license_clause("license"),
        }
    )


def with_page_urls(photos: DataFrame, site: str = PHOTO_SITE) -> DataFrame:
    """Add ``page_url`` and ``short_url``. The short URL does not require the owner."""
    page_url = F.concat(F.lit(f"{site}/photos/"), "owner", F.lit("/"), "photo_id")
    short_url = F.concat(F.lit(f"{site}/photo?id="), "photo_id")
    return photos.withColumns({"page_url": page_url, "short_url": short_url})


def with_attribution(photos: DataFrame, escape: bool = True) -> DataFrame:
    """Add the page URLs, the license columns and ``attribution``, a credit line in RDFa.

    Titles and owner names are user input, so they are HTML-escaped unless ``escape`` is false.
    """
    format_text = escape_html if escape else as_column
    attribution = F.concat(
        F.lit('<span property="dct:title" rel="dct:type">'),
        format_text("title"),
        F.lit('</span> by <a href="'),
        format_text("page_url"),
        F.lit('" property="cc:attributionName" rel="cc:attributionURL">'),
        format_text("owner_name"),
        F.lit("</a> "),
        "license_clause",
        F.lit("."),
    )
    return with_page_urls(with_license(photos)).withColumn("attribution", attribution)


def build_manifest(
    photos: DataFrame,
    collection: str = COLLECTION,
    contributor: str = CONTRIBUTOR,
    image_folder: Column | None = None,
) -> DataFrame:
    """Add ``MANIFEST_COLUMNS``, describing each photo as a single-file archive item.

    ``image_folder`` is the file's directory relative to the manifest, and defaults to ``img``.
    """
    image_folder = F.lit(IMAGE_FOLDER) if image_folder is None else image_folder
    return with_attribution(photos).withColumns(
        {
            "item": item_name(collection),
            "file": join_path(image_folder, file_name("original_url")),
            "mediatype": F.lit("image"),
            "collection": F.lit(collection),
            "creator": F.col("owner_name"),
            "language": F.lit(""),
            "description": F.col("attribution"),
            "contributor": F.lit(contributor),
            "date": utc_text("accessed"),
            "licenseurl": F.col("license_url"),
        }
    )
