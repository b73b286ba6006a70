"""Streaming jobs that process input tables incrementally as new files arrive.

They are called like the batch jobs. Each call processes the files added since the last run with
the same ``out_dir``, at most ``files_per_batch`` per micro-batch, and returns the updated result.
"""

from shutterkeep.streaming.downloads import (
    stream_error_alerts,
    stream_ledger_upsert,
    stream_vend_batches,
)
from shutterkeep.streaming.harvest import (
    stream_ingest_pages,
    stream_slice_counts,
    stream_task_cursors,
)
from shutterkeep.streaming.intake import sources_to_manifests, stream_enqueue_pages
from shutterkeep.streaming.stalls import (
    settle_stalled_downloads,
    stream_stalled_downloads,
)
from shutterkeep.streaming.uploads import stream_upload_progress

__all__ = [
    "settle_stalled_downloads",
    "sources_to_manifests",
    "stream_enqueue_pages",
    "stream_error_alerts",
    "stream_ingest_pages",
    "stream_ledger_upsert",
    "stream_slice_counts",
    "stream_stalled_downloads",
    "stream_task_cursors",
    "stream_upload_progress",
    "stream_vend_batches",
]
