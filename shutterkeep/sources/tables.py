"""Input tables, stored as ``<name>.parquet`` (a file or a directory) in the data directory."""

from pyspark.sql import DataFrame, SparkSession

_ATTRIBUTION_SCHEMA = (
    "license int, original_url string, owner string, owner_name string, title string"
)

SCHEMAS = {
    "photos": (
        f"id bigint, photo_id bigint, {_ATTRIBUTION_SCHEMA}, "
        "accessed timestamp, filepath string, uploaded_at bigint"
    ),
    "source_photos": (
        f"row_id bigint, source string, photo_id string, {_ATTRIBUTION_SCHEMA}, accessed timestamp"
    ),
    "dump_lines": "line_no bigint, dump_file string, line string",
    "search_tasks": (
        "task_id bigint, kind string, license int, characters string, start_date bigint, "
        "end_date bigint, query string, worker string, page_total int, page_current int"
    ),
    "search_pages": "seq bigint, task_id bigint, worker string, fetched_at timestamp, body string",
    "log_lines": "seq bigint, kind string, folder string, line string",
    "vend_offsets": "id bigint, ids_offset bigint",
    "downloads": "photo_id bigint, downloader string, status int, started timestamp",
    "fetched_images": (
        "seq bigint, photo_id bigint, original_url string, downloader string, "
        "fetched_at timestamp, content binary"
    ),
    "file_listing": "path string, size bigint, mtime bigint",
    "manifests": "folder string, kind string, content string",
    "archive_items": (
        "item string, metadata string, "
        "files array<struct<filename: string, size: bigint, stored_at: bigint>>"
    ),
}


def get_key_column(name: str) -> str:
    """Return the table's key, which is its first column. Rows with the same key are duplicates."""
    return SCHEMAS[name].partition(" ")[0]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, in file arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter tasks, log lines or manifests by their ``kind`` column."""
    return df.filter(df["kind"] == kind)
