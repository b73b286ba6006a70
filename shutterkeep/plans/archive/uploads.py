"""Jobs that plan incremental uploads and record them in the journals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.items import (
    ITEM_KEY,
    forward_fill_manifests,
    group_items,
    with_archive_state,
)
from shutterkeep.operators.uploads import (
    REQUEST_COLUMNS,
    UploadOptions,
    get_pending_files,
    flag_stored,
    flag_unchanged,
    plan_requests,
    with_final_metadata,
    with_item_sizes,
)
from shutterkeep.plans.archive.manifests import (
    resolve_manifest_files,
    read_manifest_file_refs,
    read_metadata_manifests,
)
from shutterkeep.scratch import materialize
from shutterkeep.sources.journal import append_journal, get_latest_journal_entries
from shutterkeep.sources.manifests import validate_manifest_header
from shutterkeep.sources.stored import StoredTable
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.steps import run_concurrently
from shutterkeep.warehouse import Warehouse


def get_journal_table(warehouse: Warehouse) -> StoredTable:
    """Return the journal table for all folders: collected lines, then lines appended by jobs."""
    initial_lines = filter_by_kind(warehouse.read("log_lines"), "journal")
    return warehouse.table("journal", initial_lines.select("seq", "folder", "line"))


def get_failed_lookups_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of items whose last lookup failed and whose metadata may be stale."""
    return warehouse.table("failed_lookups", "item string", ["item"])


def read_archive_state(warehouse: Warehouse, requested_items: DataFrame) -> DataFrame:
    """Read ``archive_items`` for the requested items, with null metadata after a failed lookup.

    Filtering here limits downstream JSON parsing to these rows.
    """
    items = warehouse.read("archive_items")
    if warehouse.has_stored("failed_lookups"):
        failed_lookups = (
            get_failed_lookups_table(warehouse).read().withColumn("failed", F.lit(True))
        )
        metadata = F.when(F.col("failed").isNull(), F.col("metadata")).alias("metadata")
        items = items.join(failed_lookups, "item", "full").select(
            "item", metadata, "files"
        )
    return items.join(requested_items.select("item").distinct(), "item", "left_semi")


def journal_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest journal entry per folder and file, which supersedes earlier entries."""
    return get_latest_journal_entries(
        get_journal_table(Warehouse(spark, data_dir, out_dir)).read()
    )


def upload_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each existing file would be uploaded in a normal run and in a forced run.

    A forced run skips the journal check (``unchanged``) but not the archive check (``stored``).
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    found_files = materialize(
        resolve_manifest_files(warehouse, read_manifest_file_refs(warehouse)).filter(
            "found"
        )
    )
    flagged_files = flag_unchanged(
        flag_stored(found_files, warehouse.read("archive_items")),
        get_journal_table(warehouse).read(),
    )
    decision_columns = {
        "upload": ~F.col("unchanged") & ~F.col("stored"),
        "upload_if_forced": ~F.col("stored"),
    }
    return flagged_files.select(
        "folder", "row_no", "item", "filename", "mtime", "unchanged", "stored"
    ).withColumns(decision_columns)


def upload_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Write every request of an incremental upload, including headers, to ``upload_plan``.

    Accepts the fields of ``UploadOptions`` as keyword arguments. Invalid manifests, missing files
    and items that cannot be uploaded go to the ``upload_problems`` report and do not block other
    uploads. Returns the requests without their headers.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return store_upload_plan(warehouse, UploadOptions(**options)).select(
        *REQUEST_COLUMNS
    )


def store_upload_plan(warehouse: Warehouse, options: UploadOptions) -> DataFrame:
    """Build and write the plan for ``upload_plan``, and return it with all columns."""
    manifests = read_metadata_manifests(warehouse)
    defaults = options.default_item, options.default_collections
    item_optional = options.default_item is not None
    manifest_rows = materialize(
        forward_fill_manifests(manifests, *defaults, item_optional)
    )
    archive_items = read_archive_state(warehouse, manifest_rows)
    items_with_state = with_archive_state(group_items(manifest_rows), archive_items)
    files, items = run_concurrently(
        warehouse.spark,
        lambda: materialize(resolve_manifest_files(warehouse, manifest_rows)),
        lambda: materialize(
            with_final_metadata(items_with_state, options.metadata_action)
        ),
    )

    problems = _find_upload_problems(
        validate_manifest_header(manifests, item_optional), files, items
    )
    pending_files = get_pending_files(
        files,
        None if options.force else get_journal_table(warehouse).read(),
        archive_items if options.check_store else None,
    )
    valid_items = with_item_sizes(items.filter(F.col("problem").isNull()), files)
    _, plan = run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("upload_problems", problems),
        lambda: warehouse.publish(
            "upload_plan", plan_requests(valid_items, pending_files, options)
        ),
    )
    return plan


def _find_upload_problems(
    manifests: DataFrame, files: DataFrame, items: DataFrame
) -> DataFrame:
    """Return missing files, blocked items and invalid manifests, each with its ``problem``."""
    missing_files = files.filter(~F.col("found")).withColumn(
        "problem", F.lit("missing_file")
    )
    blocked_items = items.filter(F.col("problem").isNotNull())
    invalid_manifests = manifests.filter(~F.col("usable")).withColumn(
        "problem", F.lit("unusable_header")
    )
    return (
        missing_files.select(*ITEM_KEY, "problem", "path")
        .unionByName(
            blocked_items.select(*ITEM_KEY, "problem"), allowMissingColumns=True
        )
        .unionByName(
            invalid_manifests.select("folder", "problem"), allowMissingColumns=True
        )
    )


def upload_journal_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record all pending files as uploaded so that the next run skips them.

    Use this after another tool has uploaded the files. Returns the appended journal lines.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    journal = get_journal_table(warehouse)
    files = resolve_manifest_files(warehouse, read_manifest_file_refs(warehouse))
    return append_journal(journal, get_pending_files(files, journal.read()))
