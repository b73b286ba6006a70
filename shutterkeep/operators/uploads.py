"""Select the files for an incremental upload and plan the upload requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true, zero_if_null
from shutterkeep.functions.layout import resolve_path
from shutterkeep.functions.urls import base_name
from shutterkeep.operators.items import (
    ITEM_KEY,
    MetadataAction,
    merged_metadata,
    build_metadata_headers,
    missing_mandatory_fields,
)
from shutterkeep.operators.skew import lookup_join
from shutterkeep.sources.archive_items import explode_archived_files
from shutterkeep.sources.journal import get_latest_journal_entries

DERIVE_HEADER = "x-archive-queue-derive"
REQUEST_COLUMNS = (
    "folder",
    "item",
    "request_no",
    "target",
    "path",
    "content_length",
    "carries_metadata",
    "size_hint",
    "derive",
)


@dataclass(frozen=True)
class UploadOptions:
    """Configuration options for an upload.

    Attributes:
        force: Upload files even if the journal shows them as unchanged.
        check_store: Skip files that the archive has stored since their last change, even if forced.
        no_derive: Never ask the archive to derive thumbnails and other formats.
        skip_fileless: Skip the metadata-only request for items with no files to upload.
        metadata_action: Whether to ``update``, ``replace`` or ``keep`` existing items' metadata.
        default_item: The item for rows before the first non-empty item cell.
        default_collections: The collections for rows before the first non-empty collection cell.
    """

    force: bool = False
    check_store: bool = False
    no_derive: bool = False
    skip_fileless: bool = False
    metadata_action: MetadataAction | str = MetadataAction.UPDATE
    default_item: str | None = None
    default_collections: str = ""


def check_manifest_files(
    manifest_rows: DataFrame, file_listing: DataFrame
) -> DataFrame:
    """Look up the files referenced by manifest rows in the file listing.

    Returns the rows that reference a file, with ``path``, ``filename``, ``found``, ``size`` and
    ``mtime``. ``file_listing`` must be unique on ``path``. ``manifest_rows`` is scanned twice.
    """
    file_refs = manifest_rows.filter(
        F.col("item").isNotNull() & F.col("file").isNotNull()
    ).select(
        "folder",
        "row_no",
        "item",
        "file",
        resolve_path("folder", "file").alias("path"),
        base_name("file").alias("filename"),
    )
    joined = lookup_join(
        file_refs, file_listing.select("path", "size", "mtime"), ["path"]
    )
    return joined.withColumn("found", F.col("size").isNotNull())


def with_item_sizes(items: DataFrame, files: DataFrame) -> DataFrame:
    """Add each item's ``files`` and ``missing_files`` counts and its ``total_bytes``."""
    aggs = {
        "files": F.count("*"),
        "missing_files": F.count_if(~F.col("found")),
        "total_bytes": F.sum("size"),
    }
    sizes = files.groupBy(*ITEM_KEY).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return items.join(sizes, ITEM_KEY, "left").withColumns(
        {name: zero_if_null(name) for name in aggs}
    )


def flag_unchanged(files: DataFrame, journal_lines: DataFrame) -> DataFrame:
    """Add ``unchanged``: true if the file is unmodified and has the same target as its last upload."""
    last_upload = get_latest_journal_entries(journal_lines).select(
        "folder", "file", F.struct("item", "filename", "mtime").alias("_last")
    )
    is_unchanged = (
        (F.col("_last.item") == F.col("item"))
        & (F.col("_last.filename") == F.col("filename"))
        & (F.col("_last.mtime") >= F.col("mtime"))
    )
    joined = files.join(last_upload, ["folder", "file"], "left")
    return joined.withColumn("unchanged", is_true(is_unchanged)).drop("_last")


def flag_stored(files: DataFrame, archive_items: DataFrame) -> DataFrame:
    """Add ``stored``: true if the archived copy is up to date. ``files`` is scanned twice."""
    joined = lookup_join(
        files, explode_archived_files(archive_items), ["item", "filename"]
    )
    is_stored = is_true(F.col("stored_at") >= F.col("mtime"))
    return joined.withColumn("stored", is_stored).drop("stored_at")


def get_pending_files(
    files: DataFrame,
    journal_lines: DataFrame | None,
    archive_items: DataFrame | None = None,
) -> DataFrame:
    """Return the files that exist and still need to be uploaded.

    Previous uploads are detected from ``journal_lines`` and ``archive_items``, if provided.
    """
    pending = files.filter("found")
    if archive_items is not None:
        pending = flag_stored(pending, archive_items).filter(~F.col("stored"))
    if journal_lines is not None:
        pending = flag_unchanged(pending, journal_lines).filter(~F.col("unchanged"))
    return pending.select(*files.columns)


def with_final_metadata(items: DataFrame, action: MetadataAction | str) -> DataFrame:
    """Merge ``metadata`` with the archived metadata and set ``problem`` if the upload is blocked.

    Uploading after a failed lookup could erase metadata that exists only in the archive.
    """
    missing_fields = F.array_intersect(
        missing_mandatory_fields("own"), missing_mandatory_fields("metadata")
    )
    problem = F.coalesce(
        F.when(F.col("metadata").isNull(), "lookup_failed"),
        F.when(F.size(missing_fields) > 0, "missing_metadata"),
    )
    merged = items.withColumns(
        {"own": F.col("metadata"), "metadata": merged_metadata(action)}
    )
    return merged.select(*ITEM_KEY, "metadata", problem.alias("problem"))


def flag_first_last(pending_files: DataFrame, no_derive: bool = False) -> DataFrame:
    """Add a per-item ``request_no`` and a ``derive`` flag.

    Deriving is expensive, so only an item's last request triggers it.
    """
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("row_no")
    is_last = F.lead("row_no").over(item_window).isNull()
    return pending_files.withColumns(
        {
            "request_no": F.row_number().over(item_window),
            "derive": is_last & F.lit(not no_derive),
        }
    )


def plan_requests(
    items: DataFrame, pending_files: DataFrame, options: UploadOptions
) -> DataFrame:
    """Return one row per upload request, with its ``target``, ``content_length`` and ``headers``.

    ``items`` must have the final ``metadata`` and ``total_bytes``. An item's first request creates
    the item and includes its metadata. An item with no pending files gets a metadata-only request,
    unless ``options.skip_fileless`` is set. The plan contains no credentials.
    """
    uploads = flag_first_last(
        pending_files.join(items.select(*ITEM_KEY), ITEM_KEY, "left_semi"),
        options.no_derive,
    )
    # Metadata size grows with an item's row count, so avoid duplicating it on every row.
    first_requests = items.withColumn("request_no", F.lit(1))
    join_type = "left" if options.skip_fileless else "full"
    requests = uploads.join(
        first_requests, [*ITEM_KEY, "request_no"], join_type
    ).withColumns(
        {
            "target": F.concat_ws("/", F.lit(""), "item", "filename"),
            "content_length": zero_if_null("size"),
            "carries_metadata": F.col("request_no") == 1,
            "size_hint": F.nullifzero("total_bytes"),
            "derive": is_true(F.col("derive")),
        }
    )
    return requests.withColumn("headers", _build_request_headers(options)).select(
        *REQUEST_COLUMNS, "headers", "row_no", "file", "filename", "mtime"
    )


def build_metadata_requests(items: DataFrame) -> DataFrame:
    """Build one request per ``item`` that overwrites its ``metadata``, with no file or derive."""
    request_columns = {
        "target": F.concat(F.lit("/"), "item"),
        "content_length": F.lit(0).cast("bigint"),
        "carries_metadata": F.lit(True),
        "size_hint": F.lit(None).cast("bigint"),
        "derive": F.lit(False),
    }
    headers = _build_request_headers(
        UploadOptions(metadata_action=MetadataAction.REPLACE)
    )
    return items.withColumns(request_columns).select(
        "item", *request_columns, headers.alias("headers")
    )


def _build_request_headers(options: UploadOptions) -> Column:
    is_first_request = F.col("carries_metadata")
    overwrite_metadata = (
        MetadataAction(options.metadata_action) is not MetadataAction.KEEP
    )
    control_values = {
        "x-amz-auto-make-bucket": F.when(is_first_request, "1"),
        "x-archive-ignore-preexisting-bucket": F.when(
            is_first_request & F.lit(overwrite_metadata), "1"
        ),
        "x-archive-size-hint": F.col("size_hint").cast("string"),
        DERIVE_HEADER: F.when(~F.col("derive"), "0"),
    }
    candidate_headers = F.array(
        *(
            F.struct(F.lit(header).alias("header"), value.alias("value"))
            for header, value in control_values.items()
        )
    )
    control_headers = F.filter(
        candidate_headers, lambda header: header["value"].isNotNull()
    )
    metadata_headers = F.transform(
        build_metadata_headers("metadata"), lambda header: header.dropFields("name")
    )
    return F.when(
        is_first_request, F.concat(control_headers, metadata_headers)
    ).otherwise(control_headers)
