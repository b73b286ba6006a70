"""Jobs that assign downloads, store the images and audit the file servers."""

from shutterkeep.plans.mirror.capacity import (
    approx_file_size_quantiles,
    layout_migration,
    mirror_tree_usage,
    plan_mirror_transfers,
)
from shutterkeep.plans.mirror.clients import crash_loops, error_log_summary
from shutterkeep.plans.mirror.storing import (
    ledger_download_run,
    mirror_store_images,
    payload_check,
    pending_downloads,
    resume_downloads,
)
from shutterkeep.plans.mirror.vending import (
    fetch_plan_page,
    fetch_script_plan,
    offset_log_audit,
    queue_id_gaps,
    replay_vended_batches,
    serve_batch,
    vend_manifest_batches,
    vend_url_batches,
)

__all__ = [
    "approx_file_size_quantiles",
    "crash_loops",
    "error_log_summary",
    "fetch_plan_page",
    "fetch_script_plan",
    "layout_migration",
    "ledger_download_run",
    "mirror_store_images",
    "mirror_tree_usage",
    "offset_log_audit",
    "payload_check",
    "pending_downloads",
    "plan_mirror_transfers",
    "queue_id_gaps",
    "replay_vended_batches",
    "resume_downloads",
    "serve_batch",
    "vend_manifest_batches",
    "vend_url_batches",
]
