"""Jobs that prepare photo metadata for the remote archive, plan uploads and verify them."""

from shutterkeep.plans.archive.audits import (
    archive_attribution_drift,
    archive_funnel,
    journal_archive_audit,
)
from shutterkeep.plans.archive.backfill import (
    archive_from_mirror,
    correct_archive_credits,
)
from shutterkeep.plans.archive.folders import collect_work_folders, export_journals
from shutterkeep.plans.archive.manifests import (
    item_metadata,
    item_sizes,
    manifest_cells,
    manifest_file_check,
    manifest_fill_rows,
    manifest_header_check,
    merge_item_metadata,
    metadata_headers,
    split_task_files,
    validate_items,
)
from shutterkeep.plans.archive.photos import (
    archive_backlog,
    archive_client_run,
    attribution_html,
)
from shutterkeep.plans.archive.uploads import (
    journal_latest,
    upload_decisions,
    upload_journal_append,
    upload_plan,
)

__all__ = [
    "archive_attribution_drift",
    "archive_backlog",
    "archive_client_run",
    "archive_from_mirror",
    "archive_funnel",
    "attribution_html",
    "collect_work_folders",
    "correct_archive_credits",
    "export_journals",
    "item_metadata",
    "item_sizes",
    "journal_archive_audit",
    "journal_latest",
    "manifest_cells",
    "manifest_file_check",
    "manifest_fill_rows",
    "manifest_header_check",
    "merge_item_metadata",
    "metadata_headers",
    "split_task_files",
    "upload_decisions",
    "upload_journal_append",
    "upload_plan",
    "validate_items",
]
