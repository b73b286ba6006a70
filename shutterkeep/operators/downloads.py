"""Operations on the download ledger, which has one row per photo whose download has started."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.images import has_payload
from shutterkeep.functions.layout import store_path
from shutterkeep.functions.urls import file_name, is_writable_name
from shutterkeep.operators.catalog import first_catalog_rows
from shutterkeep.operators.keyed import last_per_key
from shutterkeep.operators.payloads import write_payloads
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize

# Ledger status codes.
RUNNING = -1
DONE = 0
FETCH_ERROR = 1
WRITE_ERROR = 2


def fetch_status() -> Column:
    """Derive the status from a fetch's ``content``. An empty response also counts as an error."""
    return F.when(has_payload("content"), DONE).otherwise(FETCH_ERROR)


def unstarted_photos(photos: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the photos with no ledger row. Failed downloads have one, so they are not retried."""
    return first_catalog_rows(photos, "original_url").join(
        ledger, "photo_id", "left_anti"
    )


def interrupted_downloads(
    ledger: DataFrame, photos: DataFrame, downloader: str | None = None
) -> DataFrame:
    """Return the ledger rows still marked ``RUNNING``, with the catalog's ``original_url`` if any."""
    running = ledger.filter(F.col("status") == RUNNING)
    if downloader is not None:
        running = running.filter(F.col("downloader") == downloader)
    return running.join(
        first_catalog_rows(photos, "original_url").drop("id"), "photo_id", "left"
    )


def pending_photos(photos: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the unstarted and interrupted photos, with their URL and ledger row if any."""
    joined = first_catalog_rows(photos, "original_url").join(ledger, "photo_id", "left")
    return joined.filter(F.col("status").isNull() | (F.col("status") == RUNNING)).drop(
        "status"
    )


def with_latest_seq(ledger_rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the ``seq`` of each photo's latest attempt, dropping ledger rows with no attempt.

    For new rows, ``downloader`` and ``started`` are filled in from that attempt.
    """
    attempt_metadata = attempts.select(
        "photo_id", "seq", F.col("downloader").alias("by"), "fetched_at"
    )
    return ledger_rows.join(
        last_per_key(attempt_metadata, ["photo_id"], ["seq"]), "photo_id"
    ).select(
        "photo_id",
        "original_url",
        F.coalesce("downloader", "by").alias("downloader"),
        F.coalesce("started", "fetched_at").alias("started"),
        "seq",
    )


def store_blobs(photos: DataFrame, attempts: DataFrame, root: str) -> DataFrame:
    """Write the payload for each photo's ``seq`` to the blob store; add ``status, filepath, size``.

    A null ``seq`` indicates a failed fetch. A failed write is recorded and does not abort the rest.
    """
    name = file_name("original_url")
    path = F.when(is_writable_name(name), store_path("photo_id", name))
    with_paths = materialize(photos.withColumn("path", path))
    write_results = write_payloads(
        with_paths.filter(F.col("seq").isNotNull()), attempts, root
    )
    fetched_seqs = write_results.filter(F.col("size") > 0).select(
        "seq", F.lit(True).alias("fetched")
    )
    written_files = write_results.filter(F.col("error").isNull()).select("path", "size")
    joined = lookup_join(
        lookup_join(with_paths, fetched_seqs.distinct(), ["seq"]),
        written_files,
        ["path"],
    )
    is_written = F.col("size").isNotNull()
    status = (
        F.when(is_written, DONE)
        .when(F.col("fetched"), WRITE_ERROR)
        .otherwise(FETCH_ERROR)
    )
    result_cols = {"status": status, "filepath": F.when(is_written, F.col("path"))}
    return materialize(joined.withColumns(result_cols).drop("path", "fetched"))
