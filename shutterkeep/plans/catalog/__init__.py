"""Jobs that build the catalog from the dump and the harvest tables, and maintain it."""

from shutterkeep.plans.catalog.curation import (
    duplicate_photo_groups,
    license_history,
    owner_directory,
    repair_original_urls,
    url_parts,
)
from shutterkeep.plans.catalog.dump import (
    dump_import,
    dump_records,
    dump_shift_audit,
    queue_merge_catalog,
    rebuild_original_urls,
    url_repair_audit,
)
from shutterkeep.plans.catalog.intake import enqueue_all_sources
from shutterkeep.plans.catalog.reconciling import (
    approx_catalog_counts,
    conform_source_photos,
    duplicate_key_report,
    reconcile_catalog,
    source_overlap,
    source_table_transfer,
    stack_sources,
    unify_sources,
)

__all__ = [
    "approx_catalog_counts",
    "conform_source_photos",
    "dump_import",
    "dump_records",
    "dump_shift_audit",
    "duplicate_key_report",
    "duplicate_photo_groups",
    "enqueue_all_sources",
    "license_history",
    "owner_directory",
    "queue_merge_catalog",
    "rebuild_original_urls",
    "reconcile_catalog",
    "repair_original_urls",
    "source_overlap",
    "source_table_transfer",
    "stack_sources",
    "unify_sources",
    "url_parts",
    "url_repair_audit",
]
